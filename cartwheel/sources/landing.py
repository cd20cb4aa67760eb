"""Hourly JSON batch files: write, read and stage them.

A batch file is one indented-or-not JSON array of 19-field cart events named
``enriched_carts_YYYYMMDD_HHMMSS*.json``. The loader walks the landing tree
recursively, keeps only names that match that pattern and parses with a fixed
schema. A batch file may be compressed with gzip and then has ``.gz`` after its name. Each file is parsed whole by one task, so parallelism comes from the
number of files; the writer therefore bounds the records of a file.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.functions.rules import BATCH_FILE_GLOB, matches_batch_pattern
from cartwheel.schemas import EVENT, EVENT_COLUMNS, EVENT_FIELDS
from cartwheel.session import ntz
from cartwheel.sources.fs import HadoopFS

# About 25 MB of JSON, which one task later parses whole.
RECORDS_PER_FILE = 50_000
RENAMES_AT_ONCE = 16


def read_cart_files(spark: SparkSession, landing: str, mode: str = "FAILFAST") -> DataFrame:
    """Every matching batch file under ``landing``, at any depth, as typed events."""
    return (spark.read.schema(EVENT)
            .option("multiLine", True)
            .option("recursiveFileLookup", True)
            .option("pathGlobFilter", BATCH_FILE_GLOB)
            .option("mode", mode)
            .json(landing))


def typed_events(df: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The 19 event fields by name with their declared types; absent fields are NULL.

    Columns named in ``keep`` follow unchanged; every other column is dropped.
    """
    present = set(df.columns)
    return df.select(*[
        (F.col(name).cast(dtype) if name in present else F.lit(None).cast(dtype)).alias(name)
        for name, dtype in EVENT_FIELDS
    ], *keep)


def stage_events(df: DataFrame, now: dt.datetime) -> DataFrame:
    """Typed events stamped with the load time, as the staging table holds them."""
    return typed_events(df).withColumn("staging_load_date", ntz(now))


def landed_batch_rows(landed: DataFrame) -> DataFrame:
    """Records of landed files whose names the loader accepts."""
    return landed.filter(matches_batch_pattern(F.col("source_file")))


def staged_from_landed(landed: DataFrame, now: dt.datetime) -> DataFrame:
    """Staging rows for a table of landed records (one row per record, with its source file)."""
    return stage_events(landed_batch_rows(landed), now)


def json_record() -> Column:
    """An event as one JSON object with all its fields."""
    # As text a time has only the fractional digits that it needs, up to microseconds.
    time = F.replace(F.col("event_timestamp").cast("string"), F.lit(" "), F.lit("T")).alias("event_timestamp")
    return F.to_json(F.struct(*[time if c == "event_timestamp" else F.col(c) for c in EVENT_COLUMNS]), {"ignoreNullFields": "false"})


def array_line(first: Column, last: Column) -> Column:
    """An event's line in a file that holds one JSON array, a record to a line."""
    return F.concat(F.when(first, "[").otherwise(" "), json_record(), F.when(last, "]").otherwise(","))


def array_lines(records_per_file: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Turns a task's JSON records into lines, of which every ``records_per_file``, and the rest at the end, are one JSON array."""
    def lines(records: pa.Array, start: int, at_end: bool) -> pa.RecordBatch:
        place = np.arange(start, start + len(records)) % records_per_file
        closes = place == records_per_file - 1
        closes[-1] |= at_end
        opening, ending = (pa.array(np.where(*how), records.type) for how in ((place == 0, "[", ""), (closes, "]", ",")))
        return pa.RecordBatch.from_arrays([pc.binary_join_element_wise(opening, records, ending, "")], ["value"])

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        start, held = 0, None  # one batch waits, as only the next one shows that it is not the last
        for records in (batch.column(0) for batch in batches if batch.num_rows):
            if held is not None:
                yield lines(held, start, at_end=False)
                start += len(held)
            held = records
        if held is not None:
            yield lines(held, start, at_end=True)

    return task


def batch_stamp(now: dt.datetime) -> str:
    return now.strftime("%Y%m%d_%H%M%S")


def write_cart_batch(df: DataFrame, landing: str, now: dt.datetime, records_per_file: int = RECORDS_PER_FILE) -> str:
    """Write events as the batch ``enriched_carts_<stamp>``; returns the batch folder.

    Each file is one JSON array of at most ``records_per_file`` records, named
    ``enriched_carts_<stamp>-<write>-NNNNN.json`` in ``<landing>/batch_<stamp>``.
    The parts are written to a hidden scratch folder first (the loader skips
    names starting with a dot) and then renamed into the batch folder. A batch
    that is written again gets new names, which a stream that has read the
    earlier ones takes for new files; the earlier files are overwritten with an
    empty array, so the batch is replaced as a whole and nothing is deleted.
    """
    stamp, write = batch_stamp(now), uuid.uuid4().hex
    root = landing.rstrip("/")
    folder, scratch = f"{root}/batch_{stamp}", f"{root}/.batch_{stamp}-{write}"
    # The text writer starts a new file after as many lines as an array has, so records stream through and none are gathered.
    (typed_events(df).select(json_record().alias("value")).mapInArrow(array_lines(records_per_file), "value string")
     .write.option("maxRecordsPerFile", records_per_file).text(scratch))
    fs = HadoopFS(df.sparkSession, scratch)
    fs.mkdirs(folder)
    prefix = f"enriched_carts_{stamp}"
    earlier = [p for p in fs.list_names(folder) if p.startswith(prefix) and p.endswith(".json")]
    parts = sorted(p for p in fs.list_files(scratch, filled=True) if "/part-" in p)

    def publish(number: int, part: str) -> None:
        fs.rename(part, f"{folder}/{prefix}-{write[:8]}-{number:05d}.json")

    def empty(name: str) -> None:
        fs.write_text(f"{scratch}/{name}", "[]")
        fs.replace_file(f"{scratch}/{name}", f"{folder}/{name}")

    with ThreadPoolExecutor(RENAMES_AT_ONCE) as pool:
        list(pool.map(publish, range(len(parts)), parts))
        list(pool.map(empty, earlier))
    fs.delete_own(scratch)
    return folder
