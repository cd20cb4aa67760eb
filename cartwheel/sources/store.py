"""A folder of versioned Parquet tables, published through numbered manifests.

Plain Parquet has no MERGE and a table cannot be overwritten while it is
being read, so every write goes to a new version folder and a manifest file
``_manifests/<n>.json`` names the folders that make up each table. Readers
follow the newest manifest, so they never see a half-written version, and a
single manifest can publish several tables at once. Creating the manifest
fails if another writer already took that number.

A table entry lists one or more Parquet folders (an append-only table such
as the run log gains one folder per append) and may carry column defaults
for columns added after its files were written, so adding a column never
rewrites data. The main cart table is written bucketed by ``cart_id``; its
entry records the bucket count, and reading it registers the folder as a
bucketed table, so the next upsert joins it without shuffling it again
(only the staged winners move). Folders outside the root can be adopted as a table's first
version without copying them. A root without manifests exposes each
sub-folder named like a known table as that table.
"""

from __future__ import annotations

import hashlib
import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartwheel.schemas import TABLES
from cartwheel.sources.fs import HadoopFS

MANIFESTS = "_manifests"
# Tables written bucketed, with their bucket column.
BUCKETED = {"main_cart_events": "cart_id"}
# Parquet bytes that a bucket should hold; one task reads a bucket.
BUCKET_BYTES = 256 << 20
# Every upsert and refresh writes whole tables anew, and zstd takes about a quarter less than Spark's default.
COMPRESSION = "zstd"


class ConcurrentWriteError(RuntimeError):
    pass


class TableStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.fs = HadoopFS(spark, self.root)

    # -- snapshots -----------------------------------------------------
    def _manifest_numbers(self) -> list[int]:
        out = []
        for name in self.fs.list_names(f"{self.root}/{MANIFESTS}"):
            if name.endswith(".json") and name[:-5].isdigit():
                out.append(int(name[:-5]))
        return sorted(out)

    def snapshot(self) -> dict:
        """The current manifest: ``{"version", "tables", "marks"}``."""
        numbers = self._manifest_numbers()
        if numbers:
            text = self.fs.read_text(f"{self.root}/{MANIFESTS}/{numbers[-1]:020d}.json")
            return json.loads(text)
        tables = {}
        for name in self.fs.list_names(self.root):
            if name in TABLES:
                tables[name] = {"paths": [f"{self.root}/{name}"], "defaults": {}}
        return {"version": 0, "tables": tables, "marks": {}}

    def has(self, name: str) -> bool:
        return name in self.snapshot()["tables"]

    def columns_on_disk(self, name: str) -> list[str]:
        entry = self.snapshot()["tables"][name]
        return self.spark.read.parquet(entry["paths"][0]).columns

    def read(self, name: str, snapshot: dict | None = None) -> DataFrame:
        snap = snapshot or self.snapshot()
        entry = snap["tables"][name]
        schema: T.StructType | None = TABLES.get(name)
        bucket = entry.get("bucket")
        if bucket and len(entry["paths"]) == 1 and schema is not None:
            df = self._bucketed_table(entry["paths"][0], schema, bucket)
        else:
            reader = self.spark.read
            if schema is not None:
                reader = reader.schema(schema)
            df = reader.parquet(*entry["paths"])
        for col, value in entry.get("defaults", {}).items():
            dtype = schema[col].dataType if schema is not None else T.StringType()
            df = df.withColumn(col, F.lit(value).cast(dtype))
        return df

    def _bucketed_table(self, path: str, schema: T.StructType, bucket: dict) -> DataFrame:
        """Register a bucketed version folder in the session catalog (no data is touched) and read it."""
        name = "cartwheel_" + hashlib.sha1(path.encode("utf-8")).hexdigest()[:20]
        cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
        col, n = bucket["column"], int(bucket["buckets"])
        location = path.replace("'", "\\'")
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({cols}) USING parquet "
                       f"CLUSTERED BY (`{col}`) SORTED BY (`{col}`) INTO {n} BUCKETS LOCATION '{location}'")
        return self.spark.table(name)

    def mark(self, key: str):
        return self.snapshot().get("marks", {}).get(key)

    # -- writes --------------------------------------------------------
    def write_folder(self, name: str, df: DataFrame) -> str:
        """Write ``df`` as a new, unpublished version folder of ``name``."""
        path, _ = self._write(name, df)
        return path

    def _write(self, name: str, df: DataFrame) -> tuple[str, dict | None]:
        path = f"{self.root}/{name}/v-{uuid.uuid4().hex}"
        schema = TABLES.get(name)
        if schema is not None:
            df = df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
        if name not in BUCKETED:
            df.write.mode("errorifexists").parquet(path, compression=COMPRESSION)
            return path, None
        bucket = self.bucket_spec(name)
        stored = self.snapshot()["tables"].get(name, {}).get("bucket")
        if stored and bucket != stored:  # an upsert leaves the rows of each old bucket in one task, which would write to all new ones
            df = df.repartition(bucket["buckets"], bucket["column"])
        table = "cartwheel_w_" + uuid.uuid4().hex[:20]
        (df.write.mode("errorifexists").bucketBy(bucket["buckets"], bucket["column"])
         .sortBy(bucket["column"]).option("path", path).option("compression", COMPRESSION).format("parquet").saveAsTable(table))
        self.spark.sql(f"DROP TABLE IF EXISTS {table}")
        return path, bucket

    def bucket_spec(self, name: str) -> dict:
        """The bucket spec of the table's next version.

        A first bucketed version takes the session's shuffle width. The number of
        buckets then stays, so that upserts need not shuffle the table, until the stored
        buckets hold over twice ``BUCKET_BYTES`` on average.
        """
        entry = self.snapshot()["tables"].get(name, {})
        n = entry.get("bucket", {}).get("buckets") or int(self.spark.conf.get("spark.sql.shuffle.partitions", "200"))
        wanted = sum(map(self.fs.size, entry.get("paths", []))) // BUCKET_BYTES
        return {"column": BUCKETED[name], "buckets": wanted if wanted > 2 * n else n}

    def entry_for(self, name: str, path: str) -> dict:
        """A one-folder table entry, carrying the bucket spec for bucketed tables."""
        entry = {"paths": [path], "defaults": {}}
        if name in BUCKETED:
            entry["bucket"] = self.bucket_spec(name)
        return entry

    def publish(self, tables: dict[str, dict], marks: dict | None = None, base: dict | None = None) -> int:
        """Publish new entries for the given tables in one manifest; returns the version."""
        snap = base or self.snapshot()
        new_tables = dict(snap["tables"])
        new_tables.update(tables)
        new_marks = dict(snap.get("marks", {}))
        new_marks.update(marks or {})
        version = int(snap["version"]) + 1
        body = json.dumps({"version": version, "tables": new_tables, "marks": new_marks}, sort_keys=True)
        self.fs.mkdirs(f"{self.root}/{MANIFESTS}")
        if not self.fs.write_new(f"{self.root}/{MANIFESTS}/{version:020d}.json", body):
            raise ConcurrentWriteError(f"version {version} of {self.root} was published by another writer")
        return version

    def replace(self, frames: dict[str, DataFrame], marks: dict | None = None) -> int:
        """Write each frame as a new version and publish them all together."""
        base = self.snapshot()
        entries = {name: self.entry_for(name, self.write_folder(name, df)) for name, df in frames.items()}
        return self.publish(entries, marks, base)

    def append(self, name: str, df: DataFrame, marks: dict | None = None) -> int:
        """Add ``df`` to ``name`` as one more folder, leaving existing files untouched."""
        base = self.snapshot()
        path = self.write_folder(name, df)
        entry = base["tables"].get(name, {"paths": [], "defaults": {}})
        new_entry = {"paths": list(entry["paths"]) + [path], "defaults": dict(entry.get("defaults", {}))}
        return self.publish({name: new_entry}, marks, base)

    def adopt(self, tables: dict[str, str]) -> int:
        """Register existing Parquet folders or files as tables, without copying them."""
        return self.publish({name: {"paths": [path], "defaults": {}} for name, path in tables.items()})

    def add_defaults(self, name: str, defaults: dict[str, str]) -> int:
        """Add columns to a table's current files with a constant value, without rewriting them."""
        base = self.snapshot()
        entry = dict(base["tables"][name])
        merged = dict(entry.get("defaults", {}))
        merged.update(defaults)
        entry["defaults"] = merged
        return self.publish({name: entry}, None, base)
