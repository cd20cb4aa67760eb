"""Different shoppers over any range of dates, from one small stored sketch for each date."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.operators.summaries import valid_rows
from cartwheel.session import ntz
from cartwheel.sources.store import TableStore

SKETCHES = "Daily_Shopper_Sketches"
#: 2**14 registers: 16 KB for a date, and a standard error of 0.8%.
REGISTERS_LOG2 = 14


def store_shopper_sketches(store: TableStore, cleaned: DataFrame, now: dt.datetime) -> None:
    """Stores a sketch of the shoppers of each date in ``cleaned``. It takes the place of the date's earlier one; other dates are not touched."""
    sketches = valid_rows(cleaned).groupBy("transaction_date").agg(F.hll_sketch_agg("user_id", REGISTERS_LOG2).alias("shoppers"))
    store.append(SKETCHES, sketches.withColumn("stored_at", ntz(now)))


def unique_shoppers_by_range(store: TableStore) -> DataFrame:
    """``from_date``, ``to_date`` and ``approx_users`` for every two stored dates in order, or equal.

    The sketches of a range are merged, so a shopper who comes on several dates counts once. Carts are not read. Each date takes one step for every
    range that begins at or before it, so the work grows with the number of dates alone.
    """
    current = store.read(SKETCHES).groupBy("transaction_date").agg(F.max_by("shoppers", "stored_at").alias("shoppers"))
    # As many rows as the calendar has dates, so one task can order them.
    so_far = F.collect_list("transaction_date").over(Window.orderBy("transaction_date"))
    steps = current.withColumn("begins", so_far).select(F.explode("begins").alias("from_date"), F.col("transaction_date").alias("to_date"), "shoppers")
    merged = F.hll_union_agg("shoppers").over(Window.partitionBy("from_date").orderBy("to_date"))
    return steps.select("from_date", "to_date", F.hll_sketch_estimate(merged).cast("double").alias("approx_users"))
