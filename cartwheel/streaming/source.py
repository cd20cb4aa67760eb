"""The landing folder as a streaming source of typed cart events."""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.functions.rules import BATCH_FILE_GLOB
from cartwheel.schemas import EVENT
from cartwheel.sources.fs import HadoopFS
from cartwheel.sources.store import TableStore


def landed_stream(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None,
                  with_file: bool = False) -> DataFrame:
    """New matching batch files under ``landing`` (any depth) as they arrive, however old; each file is read whole."""
    reader = (spark.readStream.schema(EVENT)
              .option("multiLine", True)
              .option("recursiveFileLookup", True)
              .option("pathGlobFilter", BATCH_FILE_GLOB)
              .option("maxFileAge", "36500d")  # by default a file a week older than the newest is never read
              .option("mode", "FAILFAST"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    df = reader.json(landing)
    if with_file:
        df = df.select("*", F.col("_metadata.file_path").alias("__file_path"))
    return df


def root_path(spark: SparkSession, path: str) -> str:
    """The path part (no scheme or authority) of a folder, as it appears inside file URIs."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.makeQualified(p).toUri().getPath().rstrip("/")


def relative_file(file_uri: str, root: str) -> Column:
    """The part of a file URI in column ``file_uri`` below ``root`` (a path from ``root_path``), without the ``.gz`` of a compressed file."""
    marker = root + "/"
    path = F.url_decode(F.replace(F.col(file_uri), F.lit("+"), F.lit("%2B")))
    return F.regexp_replace(F.substr(path, F.locate(marker, path) + len(marker)), r"\.gz$", "")


def mark_key(spark: SparkSession, checkpoint: str, name: str) -> str:
    """Where the store marks the micro-batches of a stream: their ids start again with every new checkpoint."""
    query = json.loads(HadoopFS(spark, checkpoint).read_text(f"{checkpoint.rstrip('/')}/metadata"))
    return f"{name}:{query['id']}"


def applied(store: TableStore, key: str, batch_id: int) -> bool:
    """True when micro-batch ``batch_id`` was already published under ``key`` (a replay)."""
    done = store.mark(key)
    return done is not None and int(done) >= batch_id


def run(writer, once: bool = True):
    """Start a stream writer; with ``once`` process everything available, then stop."""
    query = (writer.trigger(availableNow=True) if once else writer.trigger(processingTime="1 hour")).start()
    if once:
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
    return query
