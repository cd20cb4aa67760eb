"""Session-level helpers: time literals and the shared work folder."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F


def ntz(value: dt.datetime) -> Column:
    """A zone-free ``timestamp_ntz`` literal; no session time zone is involved."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def wall_clock(not_before: dt.datetime | None = None) -> dt.datetime:
    """Current UTC time without zone, never earlier than ``not_before``."""
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    if not_before is not None and now < not_before:
        return not_before
    return now


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as configured on the session."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs that write tables or streams need a shared folder")
    return root.rstrip("/")


def work_folder(spark: SparkSession, label: str) -> str:
    """A new, unique folder under the shared checkpoint folder for one job run."""
    return f"{checkpoint_root(spark)}/cartwheel/{label}-{uuid.uuid4().hex[:12]}"
