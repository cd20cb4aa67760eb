"""Visits of each shopper, kept current from landed cart events that may arrive in any order.

A visit ends when its shopper does nothing for half an hour. What is stored is one row for each cart of a visit,
with the cart's highest-ranked version there. Two such tables can be joined into one without the events
behind them, and joining the same events again changes nothing. So a late event may lengthen a visit or join two,
and neither file order nor a restart shows in the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartwheel.operators.merge import rank_key
from cartwheel.operators.timelines import hour_number
from cartwheel.sources.landing import typed_events
from cartwheel.sources.store import TableStore
from cartwheel.sources.tables import written
from cartwheel.streaming.source import applied, landed_stream, mark_key, run

GAP_MINUTES = 30


def single_events(events: DataFrame) -> DataFrame:
    """Every event as a visit of its own; rows without a shopper, cart or time are ignored."""
    when = F.col("event_timestamp")
    return (typed_events(events).where("user_id IS NOT NULL AND cart_id IS NOT NULL AND event_timestamp IS NOT NULL")
            .select("user_id", when.alias("visit_start"), when.alias("visit_end"), "cart_id", rank_key().alias("version")))


def joined_visits(carts: DataFrame, gap_minutes: int = GAP_MINUTES) -> DataFrame:
    """The carts of visits, after visits with at most ``gap_minutes`` between them have become one.

    Visits that start in the same hour are joined first. That leaves a few for each shopper and hour, so that even
    a shared account with very many events is short when its hours are put in order. Only times and keys are needed
    for that. Versions are moved once, to the starts of the visits that their cart is in.
    """
    gap = F.make_dt_interval(mins=F.lit(gap_minutes))

    def first_start(rows: DataFrame, window, name: str) -> DataFrame:
        in_order = window.orderBy("visit_start")
        reached = F.max("visit_end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
        opens = reached.isNull() | (F.col("visit_start") > reached + gap)
        return (rows.withColumn("opened", F.when(opens, F.col("visit_start")))
                .withColumn(name, F.max("opened").over(in_order.rowsBetween(Window.unboundedPreceding, 0))).drop("opened"))

    times = carts.select("user_id", "cart_id", "visit_start", "visit_end", hour_number(F.col("visit_start")).alias("hour"))
    times = first_start(times, Window.partitionBy("user_id", "hour"), "in_hour")
    by_hour = times.groupBy("user_id", F.col("in_hour").alias("visit_start")).agg(F.max("visit_end").alias("visit_end"))
    starts = first_start(by_hour, Window.partitionBy("user_id"), "start").select("user_id", F.col("visit_start").alias("in_hour"), "start")
    by_cart = (times.select("user_id", "cart_id", "in_hour").distinct().join(starts, ["user_id", "in_hour"])
               .groupBy("user_id", "cart_id").agg(F.collect_set("start").alias("starts")))
    # The visit of a row is the last one of its cart that had begun by then.
    start = F.array_max(F.filter("starts", lambda s: s <= F.col("visit_start")))
    return (carts.join(by_cart, ["user_id", "cart_id"]).withColumn("start", start).groupBy("user_id", F.col("start").alias("visit_start"), "cart_id")
            .agg(F.max("visit_end").alias("visit_end"), F.max("version").alias("version"))
            .select("user_id", "visit_start", "visit_end", "cart_id", "version"))


def visit_totals(carts: DataFrame) -> DataFrame:
    """One row per visit: its carts, what they brought in and what was left behind."""
    abandoned = F.coalesce("version.abandoned", F.lit(False))
    money = lambda value: F.coalesce(F.sum(value), F.lit(0)).cast("decimal(28,2)")
    return carts.groupBy("user_id", "visit_start").agg(
        F.max("visit_end").alias("visit_end"), F.count("*").alias("carts"), F.count_if(abandoned).alias("abandoned_carts"),
        money(F.col("version.revenue")).alias("revenue"),
        money(F.when(abandoned, F.col("version.potential_revenue"))).alias("lost_revenue"))


def visit_stream(spark: SparkSession, landing: str, store: TableStore, checkpoint: str, gap_minutes: int = GAP_MINUTES,
                 table: str = "shopper_visits", max_files_per_trigger: int | None = None, once: bool = True):
    """Keeps ``table`` current with the visits in all batch files under ``landing``, and their carts in ``<table>_carts``.

    Only shoppers with new events are worked out again.
    """
    carts_table = f"{table}_carts"

    def update(landed: DataFrame, batch_id: int) -> None:
        key = mark_key(spark, checkpoint, f"{table}:batch")
        if applied(store, key, batch_id):
            return
        new = joined_visits(single_events(landed), gap_minutes)
        if not store.has(table):
            base, path = store.snapshot(), store.write_folder(carts_table, new)
            totals = store.write_folder(table, visit_totals(spark.read.schema(new.schema).parquet(path)))
            store.publish({carts_table: store.entry_for(carts_table, path), table: store.entry_for(table, totals)}, {key: batch_id}, base)
            return
        new = written(new, "new-visits")
        shoppers, carts = new.select("user_id").distinct(), store.read(carts_table)
        known = carts.join(shoppers, "user_id", "left_semi")
        changed = written(joined_visits(known.unionByName(new), gap_minutes), "changed-visits")
        others = lambda rows: rows.join(shoppers, "user_id", "left_anti")
        store.replace({carts_table: others(carts).unionByName(changed),
                       table: others(store.read(table)).unionByName(visit_totals(changed))}, marks={key: batch_id})

    writer = (landed_stream(spark, landing, max_files_per_trigger).writeStream.foreachBatch(update)
              .option("checkpointLocation", checkpoint).queryName(table))
    return run(writer, once)
