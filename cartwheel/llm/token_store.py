"""Token ids of documents as flat binary files, with constant-time access by document key.

A store is a folder with
``ids/``       flat files of little-endian unsigned ids, documents one after the other in key order;
``documents``  a Parquet table that places each document in a file;
``files``      a Parquet table of the files in key order, with the ids that come before each;
``index``      a Parquet table of minimal perfect hash functions, one row for each bucket of keys.
Ids take two bytes if the vocabulary allows it, else four. Files are written under new
names and count only once they are listed, so a task that is repeated after a lost executor does no harm.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartwheel.llm.tokens import ID_TYPE, by_size, encoder

KEYS_PER_BUCKET = 4096
IDS_PER_FILE = 1 << 26
#: Ids that lie together are read by one task, so that it reads a file from front to back.
IDS_PER_READ = 1 << 22


def open_folder(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system of a shared folder and the folder's path in it; a plain path is a local or mounted one."""
    return fs.FileSystem.from_uri(folder if "://" in folder or folder.startswith("file:") else f"file://{folder}")


def id_type(bytes_per_id: int) -> np.dtype:
    return np.dtype(f"<u{bytes_per_id}")


def write_ids(docs: DataFrame, folder: str, tokenizer: str, end_id: int, doc_id: str = "doc_id", text: str = "text",
              bytes_per_id: int = 2, ordinary: bool = False, in_order: bool = True) -> DataFrame:
    """Writes the flat id files of a store and its ``documents`` table, which is returned.

    Documents are sorted by key, or with ``in_order`` off written where they are read, without a shuffle; each is followed by ``end_id``, and a null text is empty.
    The table has ``doc_id``, ``file``, ``document`` (its number in the file), ``place`` (ids of
    the file before it) and ``n_ids``. ``ordinary``: see ``TextEncoder``. Repeated and null keys keep all their rows.
    """
    spark = docs.sparkSession
    most = 1 << 8 * bytes_per_id

    def write(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        system, path = open_folder(folder)
        system.create_dir(f"{path}/ids", recursive=True)
        encode, end = encoder(tokenizer, ordinary).encode, np.array([end_id], ID_TYPE).tobytes()
        out, name, place, number = None, "", 0, 0
        try:
            for frame in frames:
                keys, texts = frame["doc_id"], frame["text"].fillna("").tolist()
                for s in by_size(texts):
                    if out is None or place >= IDS_PER_FILE:
                        if out is not None:
                            out.close()
                        name, place, number = uuid.uuid4().hex, 0, 0
                        out = system.open_output_stream(f"{path}/ids/{name}")
                    ids = [x + end for x in encode(texts[s])]
                    flat = np.frombuffer(b"".join(ids), ID_TYPE)
                    if len(flat) and flat.max() >= most:
                        raise ValueError(f"token ids need more than {bytes_per_id} bytes")
                    out.write(flat.astype(id_type(bytes_per_id)).tobytes())
                    sizes = np.array([len(x) // 4 for x in ids], np.int64)
                    yield pd.DataFrame({"doc_id": keys[s], "file": name, "document": np.arange(number, number + len(ids)),
                                        "place": place + np.cumsum(sizes) - sizes, "n_ids": sizes})
                    place, number = place + int(sizes.sum()), number + len(ids)
        finally:
            if out is not None:
                out.close()

    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    if in_order:
        order = ["doc_id", F.crc32("text")]  # a repeated key can then be spread over several tasks
        rows = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    (rows.mapInPandas(write, "doc_id long, file string, document long, place long, n_ids long")
     .write.parquet(f"{folder}/documents"))
    return spark.read.parquet(f"{folder}/documents")


def key_bucket(key: Column, buckets: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")


def level_places(hashes: np.ndarray, level: int, size: int) -> np.ndarray:
    """Where each key falls in the bit table of a level."""
    mixed = (hashes ^ np.uint64(0x9E3779B97F4A7C15 * (level + 1) & 0xFFFFFFFFFFFFFFFF)) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return ((mixed ^ (mixed >> np.uint64(32))) % np.uint64(size)).astype(np.int64)


def build_levels(hashes: np.ndarray) -> list[np.ndarray]:
    """Bit tables of a minimal perfect hash function over distinct hashes.

    Keys that are alone in their place of a level are marked there; the others
    go on to the next level. A key's slot is the number of marks before its own.
    """
    levels = []
    while len(hashes):
        size = 2 * len(hashes) + 64
        places = level_places(hashes, len(levels), size)
        alone = np.bincount(places, minlength=size)[places] == 1
        bits = np.zeros(size, bool)
        bits[places[alone]] = True
        levels.append(bits)
        hashes = hashes[~alone]
    return levels


def find_slots(levels: list[np.ndarray], hashes: np.ndarray) -> np.ndarray:
    """The slot of each key, or -1 where no level marks it."""
    slots, rest, before = np.full(len(hashes), -1), np.arange(len(hashes)), 0
    for level, bits in enumerate(levels):
        places = level_places(hashes[rest], level, len(bits))
        marked = bits[places]
        slots[rest[marked]] = before + np.cumsum(bits)[places[marked]] - 1
        rest, before = rest[~marked], before + int(bits.sum())
    return slots


INDEX_TYPE = "bucket int, levels array<binary>, level_bits array<int>, prints binary, file_numbers binary, places binary, sizes binary"


def build_index(bucket: tuple, rows: pd.DataFrame) -> pd.DataFrame:
    """One bucket's hash function and, by slot, the keys' fingerprints and places. A repeated key leads to its first document."""
    rows = rows.sort_values(["hash", "file_number", "place"])
    again = rows["hash"].duplicated()
    if (again & (rows["print"] != rows["print"].shift())).any():
        raise ValueError("two keys have the same 64-bit hash")
    rows = rows[~again]
    hashes = rows["hash"].to_numpy().view(np.uint64)
    levels = build_levels(hashes)
    rows = rows.iloc[np.argsort(find_slots(levels, hashes))]
    return pd.DataFrame([{"bucket": bucket[0], "levels": [np.packbits(b).tobytes() for b in levels], "level_bits": [len(b) for b in levels],
                          "prints": rows["print"].to_numpy("<u4").tobytes(), "file_numbers": rows["file_number"].to_numpy("<i4").tobytes(),
                          "places": rows["place"].to_numpy("<i8").tobytes(), "sizes": rows["n_ids"].to_numpy("<i8").tobytes()}])


def write_token_store(docs: DataFrame, folder: str, tokenizer: str, end_id: int, doc_id: str = "doc_id",
                      text: str = "text", bytes_per_id: int = 2) -> None:
    """Writes a store of all documents to a new shared ``folder``. An empty table gives a store without files; null keys are stored but not indexed."""
    placed = write_ids(docs, folder, tokenizer, end_id, doc_id, text, bytes_per_id)
    in_order = Window.orderBy("first", "last", "file")  # a row for each file, not for each document
    (placed.groupBy("file").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"), F.sum("n_ids").alias("n_ids"))
     .select("file", F.row_number().over(in_order).alias("file_number"),
             (F.sum("n_ids").over(in_order) - F.col("n_ids")).alias("ids_before"), F.lit(bytes_per_id).alias("bytes_per_id"))
     .write.parquet(f"{folder}/files"))
    files = docs.sparkSession.read.parquet(f"{folder}/files").select("file", "file_number")
    buckets = placed.count() // KEYS_PER_BUCKET + 1
    keyed = (placed.where("doc_id IS NOT NULL").join(files, "file")
             .select(key_bucket(F.col("doc_id"), buckets).alias("bucket"), F.xxhash64("doc_id").alias("hash"),
                     F.crc32(F.col("doc_id").cast("string")).alias("print"), "file_number", "place", "n_ids"))
    (keyed.groupBy("bucket").applyInPandas(build_index, INDEX_TYPE).withColumn("buckets", F.lit(buckets))
     .write.parquet(f"{folder}/index"))


def locate(bucket: tuple, keys: pd.DataFrame, index: pd.DataFrame) -> pd.DataFrame:
    """Places of one bucket's keys; keys that the store lacks are left out."""
    columns = ["doc_id", "file_number", "place", "n_ids"]
    if not len(index) or not len(keys):
        return pd.DataFrame(columns=columns)
    at = index.iloc[0]
    levels = [np.unpackbits(np.frombuffer(b, np.uint8), count=n).astype(bool) for b, n in zip(at["levels"], at["level_bits"])]
    slots = find_slots(levels, keys["hash"].to_numpy().view(np.uint64))
    known = slots >= 0
    known[known] = np.frombuffer(at["prints"], "<u4")[slots[known]] == keys["print"].to_numpy()[known]
    slots = slots[known]
    return pd.DataFrame({"doc_id": keys["doc_id"].to_numpy()[known], "file_number": np.frombuffer(at["file_numbers"], "<i4")[slots],
                         "place": np.frombuffer(at["places"], "<i8")[slots], "n_ids": np.frombuffer(at["sizes"], "<i8")[slots]})


def read_documents(spark: SparkSession, folder: str, keys: DataFrame, doc_id: str = "doc_id") -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it) and ``ids`` (little-endian unsigned 32-bit) for every key that the store holds.

    Each key is hashed to its slot and the ids are read from that place. A null or unknown key gives no row, a repeated key one row each time.
    """
    index = spark.read.parquet(f"{folder}/index")
    first = index.select("buckets").first()
    if first is None:
        return spark.createDataFrame([], "doc_id long, start long, ids binary")
    keys = (keys.select(F.col(doc_id).cast("long").alias("doc_id")).where("doc_id IS NOT NULL")
            .select("doc_id", F.xxhash64("doc_id").alias("hash"), F.crc32(F.col("doc_id").cast("string")).alias("print"),
                    key_bucket(F.col("doc_id"), first["buckets"]).alias("bucket")))
    places = (keys.groupBy("bucket").cogroup(index.groupBy("bucket"))
              .applyInPandas(locate, "doc_id long, file_number int, place long, n_ids long")
              .join(spark.read.parquet(f"{folder}/files"), "file_number")
              .repartition("file_number", F.floor(F.col("place") / IDS_PER_READ))
              .sortWithinPartitions("file_number", "place"))

    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        system, path = open_folder(folder)
        name, file = "", None
        for frame in frames:
            ids, held, start = [], 0, 0
            for i, row in enumerate(frame.itertuples(index=False)):
                if row.file != name:
                    name, file = row.file, system.open_input_file(f"{path}/ids/{row.file}")
                raw = file.read_at(row.n_ids * row.bytes_per_id, row.place * row.bytes_per_id)
                ids.append(np.frombuffer(raw, id_type(row.bytes_per_id)).astype(ID_TYPE).tobytes())
                held += row.n_ids
                if held > IDS_PER_READ or i + 1 == len(frame):
                    part = frame.iloc[start:i + 1]
                    yield pd.DataFrame({"doc_id": part["doc_id"], "start": part["ids_before"] + part["place"], "ids": ids})
                    ids, held, start = [], 0, i + 1

    return places.mapInPandas(read, "doc_id long, start long, ids binary")
