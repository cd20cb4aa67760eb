"""The shop's Parquet tables in a folder, and intermediate tables of a job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartwheel.session import work_folder


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def written(df: DataFrame, label: str) -> DataFrame:
    """``df`` as a Parquet table in a new shared folder, so that later steps neither recompute it nor need the executors that made it."""
    folder = work_folder(df.sparkSession, label)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
