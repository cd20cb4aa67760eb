"""Summarise each landed batch file once as it arrives.

A file is always read whole within one micro-batch, so its summary is a
plain aggregation of that micro-batch. It replaces the file's row in a results
table, so neither a replay after a restart nor a new checkpoint repeats a file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartwheel.operators.profile import file_summaries
from cartwheel.sources.store import TableStore
from cartwheel.streaming.source import applied, landed_stream, mark_key, relative_file, root_path, run


def file_summary_stream(spark: SparkSession, landing: str, store: TableStore, checkpoint: str,
                        table: str = "batch_file_summaries", max_files_per_trigger: int | None = None,
                        once: bool = True):
    root = root_path(spark, landing)

    def summarize(batch: DataFrame, batch_id: int) -> None:
        key = mark_key(spark, checkpoint, f"{table}:batch")
        if applied(store, key, batch_id):
            return
        events = batch.withColumn("source_file", relative_file("__file_path", root)).drop("__file_path")
        result = summaries = file_summaries(events).persist()
        try:
            if store.has(table):
                result = store.read(table).join(summaries.select("source_file"), "source_file", "left_anti").unionByName(summaries)
            store.replace({table: result}, marks={key: batch_id})
        finally:
            summaries.unpersist()

    writer = (landed_stream(spark, landing, max_files_per_trigger, with_file=True).writeStream
              .foreachBatch(summarize).option("checkpointLocation", checkpoint).queryName(table))
    return run(writer, once)
