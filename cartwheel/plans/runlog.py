"""Entries of the append-only run log."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.schemas import RUN_LOG
from cartwheel.session import wall_clock

UPSERT_COMPLETED = ("UPSERT_COMPLETED", "Staging rows merged into main_cart_events.")
REFRESH_COMPLETED = ("REFRESH_COMPLETED", "Analytics tables rebuilt from main_cart_events.")
UPSERT_COUNTS = ("staging_rows", "main_rows_before", "main_rows_after", "inserted_or_updated_rows")
REFRESH_COUNTS = ("cleaned_rows", "daily_summary_rows", "category_rows", "abandonment_rows")


def next_run_id(log: DataFrame) -> int:
    """max(run_id) + 1, or 1 for an empty log (the log holds one small row per step)."""
    top = log.agg(F.max("run_id")).first()[0]
    return 1 if top is None else int(top) + 1


def log_entry(spark: SparkSession, run_id: int, status: tuple[str, str], counts: dict[str, int],
              not_before: dt.datetime | None = None, run_time: dt.datetime | None = None) -> DataFrame:
    row = {f.name: None for f in RUN_LOG.fields}
    row.update({k: (None if v is None else int(v)) for k, v in counts.items()})
    row["run_id"] = run_id
    row["run_time"] = run_time or wall_clock(not_before)
    row["status"], row["message"] = status
    return spark.createDataFrame([tuple(row[f.name] for f in RUN_LOG.fields)], RUN_LOG)
