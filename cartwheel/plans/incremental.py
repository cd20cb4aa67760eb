"""Summaries kept current after an upsert without reading all carts again.

Daily summary: it counts different shoppers, so a date is worked out anew. Only dates that hold an old or a new version of a touched cart are
re-aggregated; stored rows of every other date are kept as they are. The
set of affected dates is bounded by the calendar (a few hundred values), so
it is broadcast to filter the cleaned rows.

Category and reason summaries: the old versions of the changed carts are subtracted from stored
totals and the new ones added.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.operators.clean import clean_carts
from cartwheel.operators.merge import guarded_upsert, latest_per_cart, upsert
from cartwheel.operators.running_totals import (CATEGORY_KEYS, REASON_KEYS, added, category_summary, category_totals,
                                                reason_summary, reason_totals)
from cartwheel.operators.summaries import daily_summary
from cartwheel.session import ntz
from cartwheel.sources.store import TableStore
from cartwheel.sources.tables import written

MAIN = "main_cart_events"
DAILY = "Daily_Summary"
#: Totals table, its keys, how carts count in it, and the summary that follows from it.
TOTALS = (("Category_Totals", CATEGORY_KEYS, category_totals, "Category_Performance", category_summary),
          ("Reason_Totals", REASON_KEYS, reason_totals, "Abandonment_Analysis", reason_summary))


def incremental_daily_refresh(store: TableStore, staging: DataFrame, now: dt.datetime) -> DataFrame:
    """Upsert ``staging`` into the store's main table and bring Daily_Summary up to date.

    A store without a Daily_Summary first gets the full summary of its
    current main table, so the stored rows start out correct.
    """
    snap = store.snapshot()
    old_main = store.read(MAIN, snap)
    if DAILY not in snap["tables"]:
        store.replace({DAILY: daily_summary(clean_carts(old_main, now), now)})
        snap = store.snapshot()
    winners = written(latest_per_cart(staging), "winners")
    new_main_path = store.write_folder(MAIN, upsert(old_main, winners, now))
    new_main = store.spark.read.schema(old_main.schema).parquet(new_main_path)

    old_dates = clean_carts(old_main.join(winners.select("cart_id"), "cart_id", "left_semi"), now).select("transaction_date")
    # The upsert stamps every cart that it touches.
    new_dates = clean_carts(new_main.where(F.col("last_updated_at") == ntz(now)), now).select("transaction_date")
    dates = written(old_dates.unionByName(new_dates).distinct().withColumnRenamed("transaction_date", "summary_date"), "dates")

    cleaned = clean_carts(new_main, now)
    affected = F.broadcast(dates.withColumnRenamed("summary_date", "transaction_date"))
    recomputed = daily_summary(cleaned.join(affected, "transaction_date", "left_semi"), now)
    kept = store.read(DAILY, snap).join(F.broadcast(dates), "summary_date", "left_anti")
    daily_path = store.write_folder(DAILY, kept.unionByName(recomputed))
    store.publish({MAIN: store.entry_for(MAIN, new_main_path),
                   DAILY: {"paths": [daily_path], "defaults": {}}}, None, snap)
    return store.read(DAILY)


def incremental_summary_refresh(store: TableStore, staging: DataFrame, now: dt.datetime) -> None:
    """Merge ``staging`` into the main table and bring the category and reason summaries up to date from the changed carts.

    A stored cart is replaced only by a version that ranks at or above it, so the order of upserts does not
    matter. The new main table, both totals tables and both summaries are published together. Totals that the store
    lacks are first built from its main table.
    """
    snap = store.snapshot()
    old_main = store.read(MAIN, snap)
    missing = {table: added(count(clean_carts(old_main, now)), keys) for table, keys, count, _, _ in TOTALS if table not in snap["tables"]}
    if missing:
        store.replace(missing)
        snap = store.snapshot()
    new_main_path = store.write_folder(MAIN, guarded_upsert(old_main, latest_per_cart(staging), now))
    # The merge stamps the carts that it changes. One with the same stamp from before counts with equal versions on both sides.
    changed = written(store.spark.read.schema(old_main.schema).parquet(new_main_path).where(F.col("last_updated_at") == ntz(now)), "changed-carts")
    before = written(old_main.join(changed.select("cart_id"), "cart_id", "left_semi"), "carts-before")
    entries = {MAIN: store.entry_for(MAIN, new_main_path)}
    for table, keys, count, summary, finished in TOTALS:
        change = count(clean_carts(changed, now), clean_carts(before, now))
        path = store.write_folder(table, added(store.read(table, snap).unionByName(change), keys))
        entries[table] = {"paths": [path], "defaults": {}}
        entries[summary] = {"paths": [store.write_folder(summary, finished(store.spark.read.parquet(path), now))], "defaults": {}}
    store.publish(entries, None, snap)


def both_summaries(store: TableStore) -> DataFrame:
    """The stored category and reason summaries in one table; columns that a summary lacks are NULL."""
    category, reason = store.read("Category_Performance").drop("LoadDate"), store.read("Abandonment_Analysis").drop("LoadDate")
    both = (category.withColumn("summary", F.lit("category"))
            .unionByName(reason.withColumn("summary", F.lit("reason")), allowMissingColumns=True))
    keys = ["summary", *CATEGORY_KEYS, *REASON_KEYS]
    return both.select(*keys, *[c for c in both.columns if c not in keys])
