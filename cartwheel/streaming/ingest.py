"""Keep the main cart table and the reporting tables current as batch files land.

Each micro-batch of new files is staged, merged into main with the recency
guard (an older late version never replaces a newer stored one), and the
reporting tables are rebuilt; both steps publish with the micro-batch id as
a mark in the table store. ``foreachBatch`` is at-least-once, so a replayed
batch finds its mark and is skipped: every file is applied exactly once for
each checkpoint, a new checkpoint applies all files again without harm, and
because the guard makes the merge order-independent, any grouping of files
into micro-batches reaches the same cart contents. No watermark is set, so
late corrections are never dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartwheel.plans.hourly import refresh_step, upsert_step
from cartwheel.session import wall_clock
from cartwheel.sources.landing import stage_events
from cartwheel.sources.store import TableStore
from cartwheel.streaming.source import applied, landed_stream, mark_key, run


def ingest_stream(spark: SparkSession, landing: str, store: TableStore, checkpoint: str,
                  max_files_per_trigger: int | None = None, once: bool = True,
                  name: str = "cart_ingest", refresh: bool = True):
    """Start (or resume from ``checkpoint``) the ingest of new batch files into ``store``.

    With ``once`` every file available now is applied and the call returns;
    otherwise the query keeps running with an hourly trigger. Each micro-batch writes the main and
    reporting tables anew, so a backlog is taken as one unless ``max_files_per_trigger`` splits it.
    """
    def apply(batch: DataFrame, batch_id: int) -> None:
        now = wall_clock()
        upsert_key, refresh_key = (mark_key(spark, checkpoint, f"{name}:{step}") for step in ("upsert", "refresh"))
        if not applied(store, upsert_key, batch_id):
            upsert_step(store, now, guarded=True, staging=stage_events(batch, now), marks={upsert_key: batch_id})
        if refresh and not applied(store, refresh_key, batch_id):
            refresh_step(store, now, marks={refresh_key: batch_id})

    writer = (landed_stream(spark, landing, max_files_per_trigger).writeStream
              .foreachBatch(apply).option("checkpointLocation", checkpoint).queryName(name))
    return run(writer, once)
