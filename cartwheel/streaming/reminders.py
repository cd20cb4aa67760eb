"""Reminders for carts that their shopper left and did not touch again for some hours.

Spark keeps every cart's landed versions as the state of a streaming aggregation. When new files change a cart, its reminders are worked
out anew from all its versions and replace the old ones in a results table. No watermark is set: a row
that arrives late can still take a reminder back or bring one. The latest event time seen
so far is the clock, and reminders planned for later are stored but not yet listed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.operators.merge import rank_key
from cartwheel.session import ntz
from cartwheel.sources.landing import typed_events
from cartwheel.sources.store import TableStore
from cartwheel.streaming.source import applied, landed_stream, mark_key, run

QUIET_HOURS = 24


def cart_versions(events: DataFrame) -> DataFrame:
    """``cart_id`` and its different ``versions``; rows without a cart or a time are ignored."""
    rows = typed_events(events).where("cart_id IS NOT NULL AND event_timestamp IS NOT NULL")
    return rows.groupBy("cart_id").agg(F.collect_set(rank_key()).alias("versions"))


def planned_reminders(carts: DataFrame, quiet_hours: int = QUIET_HOURS) -> DataFrame:
    """A row for each abandoned version that no other one follows within ``quiet_hours``.

    Of versions with equal times only the highest-ranked can stand last, so
    the others are followed at once and give no reminder.
    """
    versions = F.array_sort("versions")
    steps = carts.select("cart_id", F.inline(F.arrays_zip(versions.alias("left"), F.slice(versions, 2, F.size(versions)).alias("next"))))
    left_at = F.col("left.event_timestamp")
    due_at = left_at + F.make_dt_interval(hours=F.lit(quiet_hours))
    return (steps.where(F.col("left.abandoned") & (F.col("next").isNull() | (F.col("next.event_timestamp") > due_at)))
            .select("cart_id", left_at.alias("left_at"), due_at.alias("due_at"), "left.user_id", "left.potential_revenue"))


def reminder_stream(spark: SparkSession, landing: str, store: TableStore, checkpoint: str, quiet_hours: int = QUIET_HOURS,
                    table: str = "cart_reminders", max_files_per_trigger: int | None = None, once: bool = True):
    """Keeps ``table`` current with the reminders of all batch files under ``landing``; read it with ``due_reminders``."""
    def update(changed: DataFrame, batch_id: int) -> None:
        key = mark_key(spark, checkpoint, f"{table}:batch")
        if applied(store, key, batch_id):
            return
        changed.persist()  # read three times; each reading would run the stateful aggregation again
        try:
            latest = changed.select(F.max(F.array_max("versions")["event_timestamp"]).cast("string")).first()[0]
            clock = max(filter(None, [store.mark(f"{table}:clock"), latest]), default=None)
            reminders = planned_reminders(changed, quiet_hours)
            if store.has(table):
                reminders = store.read(table).join(changed.select("cart_id"), "cart_id", "left_anti").unionByName(reminders)
            store.replace({table: reminders}, marks={key: batch_id, f"{table}:clock": clock})
        finally:
            changed.unpersist()

    versions = cart_versions(landed_stream(spark, landing, max_files_per_trigger))
    writer = (versions.writeStream.outputMode("update").foreachBatch(update)
              .option("checkpointLocation", checkpoint).queryName(table))
    return run(writer, once)


def due_reminders(store: TableStore, table: str = "cart_reminders") -> DataFrame:
    """The reminders that are due by the latest event time that the stream has seen."""
    clock = store.mark(f"{table}:clock")
    return store.read(table).where(F.col("due_at") <= (ntz(dt.datetime.fromisoformat(clock)) if clock else F.lit(None)))
