"""Category and reason summaries as sums that carts can be added to and taken from.

A summary's rates and averages cannot be updated, but the counts and sums behind them can. ``sign`` is 1 for
a cart that comes in and -1 for one that goes; totals of both kinds add up to the totals of the carts that
are left, and the finished summaries follow from those.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel.functions.measures import percent, ratio
from cartwheel.functions.rules import folded
from cartwheel.operators.summaries import is_abandoned, is_completed, money, share_of_total, valid_rows
from cartwheel.session import ntz

CATEGORY_KEYS = ["category_group", "primary_category"]
REASON_KEYS = ["abandonment_category"]


def _known(column: str) -> Column:
    return F.col(column).isNotNull()


def _count(condition: Column) -> Column:
    return F.when(condition, F.col("sign")).otherwise(0).cast("long")


def _amount(column: str, condition: Column | None = None) -> Column:
    held = _known(column) if condition is None else _known(column) & condition
    return F.when(held, F.col(column) * F.col("sign")).otherwise(0).cast("decimal(28,2)")


def _device(name: str) -> Column:
    return _count(F.coalesce(folded(F.col("device_type")) == F.lit(name), F.lit(False)))


def added(totals: DataFrame, keys: list[str]) -> DataFrame:
    """Totals with equal keys as one row; groups without carts are gone."""
    sums = [F.sum(f.name).cast(f.dataType).alias(f.name) for f in totals.schema if f.name not in keys]
    return totals.groupBy(*keys).agg(*sums).where("carts > 0")


def _signed(cleaned: DataFrame, sign: int) -> DataFrame:
    return valid_rows(cleaned).withColumn("sign", F.lit(sign))


def category_totals(arrived: DataFrame, gone: DataFrame | None = None) -> DataFrame:
    """Sums per category over cleaned carts, less those of ``gone``. A group can have fewer than no carts until it is added to earlier totals."""
    rows = _signed(arrived, 1) if gone is None else _signed(arrived, 1).unionByName(_signed(gone, -1))
    return rows.select(*CATEGORY_KEYS, *[c.alias(name) for name, c in {
        "carts": F.col("sign").cast("long"), "completed": _count(is_completed()), "abandoned": _count(is_abandoned()),
        "revenue": _amount("revenue"), "potential_revenue": _amount("potential_revenue"), "lost_revenue": _amount("potential_revenue", is_abandoned()),
        "products": _amount("total_products"), "prices": _amount("avg_product_price"), "priced": _count(_known("avg_product_price")),
        "minutes": _amount("session_duration_minutes"), "timed": _count(_known("session_duration_minutes"))}.items()])


def reason_totals(arrived: DataFrame, gone: DataFrame | None = None) -> DataFrame:
    """The same per abandonment reason, over abandoned carts."""
    rows = _signed(arrived, 1) if gone is None else _signed(arrived, 1).unionByName(_signed(gone, -1))
    registered = F.col("is_registered_user")
    return rows.where(is_abandoned()).select(*REASON_KEYS, *[c.alias(name) for name, c in {
        "carts": F.col("sign").cast("long"), "lost_revenue": _amount("potential_revenue"), "products": _amount("total_products"),
        "minutes": _amount("session_duration_minutes"), "timed": _count(_known("session_duration_minutes")),
        "mobile": _device("mobile"), "desktop": _device("desktop"), "tablet": _device("tablet"),
        "registered": _count(registered), "guests": _count(~registered)}.items()])


def _mean(total: str, count: str, precision: int) -> Column:
    return ratio((F.col(total) * 100).cast("decimal(38,0)"), F.col(count), 2, 2, precision)


def category_summary(totals: DataFrame, now: dt.datetime) -> DataFrame:
    """The category performance table that the totals stand for."""
    return totals.select(
        *CATEGORY_KEYS, F.col("carts").alias("total_carts"), F.col("completed").alias("completed_carts"), F.col("abandoned").alias("abandoned_carts"),
        percent(F.col("abandoned"), F.col("carts")).alias("abandonment_rate"), money(F.col("revenue")).alias("total_revenue"),
        money(F.col("potential_revenue")).alias("potential_revenue"), money(F.col("lost_revenue")).alias("lost_revenue"),
        _mean("revenue", "completed", 18).alias("revenue_per_completed_cart"), _mean("products", "carts", 10).alias("avg_products_per_cart"),
        _mean("prices", "priced", 18).alias("avg_product_price"), _mean("minutes", "timed", 10).alias("avg_session_duration"), ntz(now).alias("LoadDate"))


def reason_summary(totals: DataFrame, now: dt.datetime) -> DataFrame:
    """The abandonment analysis table that the totals stand for."""
    return totals.select(
        *REASON_KEYS, F.col("carts").alias("total_abandoned_carts"), share_of_total("carts").alias("percentage_of_abandonments"),
        money(F.col("lost_revenue")).alias("total_lost_revenue"), _mean("lost_revenue", "carts", 18).alias("avg_lost_cart_value"),
        _mean("products", "carts", 10).alias("avg_products_in_cart"), _mean("minutes", "timed", 10).alias("avg_session_duration"),
        F.col("mobile").alias("mobile_count"), F.col("desktop").alias("desktop_count"), F.col("tablet").alias("tablet_count"),
        F.col("registered").alias("registered_user_carts"), F.col("guests").alias("guest_user_carts"), ntz(now).alias("LoadDate"))
