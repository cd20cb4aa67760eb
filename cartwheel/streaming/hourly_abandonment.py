"""Running per-hour event, abandonment and revenue counts over the landed stream.

A stateful streaming aggregation keyed by (date, hour) with no watermark:
late rows update their own hour however late they arrive, and the state
holds one small row per hour of history. Each micro-batch's updated hours
replace their rows in a results table of the table store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.sources.store import TableStore
from cartwheel.streaming.source import applied, landed_stream, mark_key, run

KEYS = ["event_date", "event_hour"]


def hourly_counts(events: DataFrame) -> DataFrame:
    rows = events.filter(F.col("event_timestamp").isNotNull())
    return rows.groupBy(F.to_date("event_timestamp").alias("event_date"),
                        F.hour("event_timestamp").alias("event_hour")).agg(
        F.count(F.lit(1)).alias("events"),
        F.count(F.when(F.col("abandoned") == F.lit(True), 1)).alias("abandoned_events"),
        F.coalesce(F.sum("revenue"), F.lit(0)).cast("decimal(28,2)").alias("revenue"),
        F.coalesce(F.sum("potential_revenue"), F.lit(0)).cast("decimal(28,2)").alias("potential_revenue"),
    )


def hourly_abandonment_stream(spark: SparkSession, landing: str, store: TableStore, checkpoint: str,
                              table: str = "hourly_abandonment", max_files_per_trigger: int | None = None,
                              once: bool = True):
    def merge_hours(updated: DataFrame, batch_id: int) -> None:
        key = mark_key(spark, checkpoint, f"{table}:batch")
        if applied(store, key, batch_id):
            return
        updated.persist()  # read twice below; each reading would run the stateful aggregation again
        try:
            result = updated
            if store.has(table):
                result = store.read(table).join(updated.select(*KEYS), KEYS, "left_anti").unionByName(updated)
            store.replace({table: result}, marks={key: batch_id})
        finally:
            updated.unpersist()

    counts = hourly_counts(landed_stream(spark, landing, max_files_per_trigger))
    writer = (counts.writeStream.outputMode("update").foreachBatch(merge_hours)
              .option("checkpointLocation", checkpoint).queryName(table))
    return run(writer, once)
