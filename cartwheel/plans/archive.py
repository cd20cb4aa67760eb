"""Merges waiting batch files into the main cart table and then moves them out of the landing zone."""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import unquote, urlparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.plans.hourly import upsert_step
from cartwheel.schemas import EVENT
from cartwheel.sources.fs import HadoopFS
from cartwheel.sources.landing import RENAMES_AT_ONCE, read_cart_files, stage_events
from cartwheel.sources.store import TableStore
from cartwheel.streaming.source import relative_file, root_path


def archive_batches(spark: SparkSession, landing: str, archive: str, store: TableStore, now: dt.datetime) -> int:
    """Applies every matching batch file to main, moves it to the same relative path under ``archive``; returns the number of files.

    The merge never lets an older version replace a newer one, so a run that
    stopped half-way can be repeated: files that were merged but not moved change nothing. Files that arrive
    during the run wait for the next one. A name that the archive already has gets a number, and both files stay.
    """
    events = read_cart_files(spark, landing)
    root = root_path(spark, landing)
    files = [unquote(urlparse(uri).path) for uri in events.inputFiles()]  # exactly those that are merged below
    if not files:
        return 0
    upsert_step(store, now, guarded=True, staging=stage_events(events, now))
    fs = HadoopFS(spark, landing)

    def move(path: str) -> None:
        relative = path[len(root) + 1:]
        ending = ".json.gz" if relative.endswith(".gz") else ".json"
        target, copy = f"{archive.rstrip('/')}/{relative}", 0
        while fs.exists(target):
            copy += 1
            target = f"{archive.rstrip('/')}/{relative.removesuffix(ending)}-again{copy}{ending}"
        fs.mkdirs(target.rpartition("/")[0])
        if not fs.rename(f"{landing.rstrip('/')}/{relative}", target):
            raise OSError(f"{relative} was merged but could not be moved to {target}")

    with ThreadPoolExecutor(RENAMES_AT_ONCE) as pool:
        list(pool.map(move, files))
    return len(files)


def files_by_area(spark: SparkSession, **areas: str) -> DataFrame:
    """``source_file`` (relative path), ``area`` and ``records`` of every file with records below the named folders."""
    found = None
    for area, folder in areas.items():
        rows = (spark.read.schema(EVENT).option("multiLine", True).option("recursiveFileLookup", True).json(folder)
                .select(F.col("_metadata.file_path").alias("uri"))
                .groupBy("uri").agg(F.count("*").alias("records"))
                .select(relative_file("uri", root_path(spark, folder)).alias("source_file"), F.lit(area).alias("area"), "records"))
        found = rows if found is None else found.unionByName(rows)
    return found
