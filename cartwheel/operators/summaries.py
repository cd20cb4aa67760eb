"""The three stored summary tables, rebuilt from the cleaned carts.

Each is one filter and one hash aggregation (partial on the map side,
final after a shuffle on the group key). Averages are exact and rounded
half up to two places before they are stored.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.functions.measures import count_if, exact_mean, percent, ratio, sum_if, unscaled_sum
from cartwheel.functions.rules import folded
from cartwheel.session import ntz



def is_abandoned():
    return F.col("abandoned") == F.lit(True)


def is_completed():
    return F.col("abandoned") == F.lit(False)


def money(col, precision: int = 18):
    return col.cast(f"decimal({precision},2)")


def valid_rows(cleaned: DataFrame) -> DataFrame:
    return cleaned.filter(F.col("has_valid_data"))


def daily_summary(cleaned: DataFrame, now: dt.datetime) -> DataFrame:
    n = F.count(F.lit(1))
    return (valid_rows(cleaned).groupBy(F.col("transaction_date").alias("summary_date")).agg(
        n.alias("total_carts"),
        count_if(is_completed()).alias("total_completed_carts"),
        count_if(is_abandoned()).alias("total_abandoned_carts"),
        percent(count_if(is_abandoned()), n).alias("abandonment_rate"),
        percent(count_if(is_completed()), n).alias("completion_rate"),
        money(F.sum("revenue")).alias("total_revenue"),
        money(F.sum(F.col("revenue") + F.col("potential_revenue"))).alias("total_potential_revenue"),
        money(sum_if(is_abandoned(), F.col("potential_revenue"))).alias("lost_revenue"),
        exact_mean(F.col("cart_value"), 2, 2, 18).alias("avg_cart_value"),
        exact_mean(F.when(is_completed(), F.col("cart_value")), 2, 2, 18).alias("avg_completed_cart_value"),
        F.count_distinct("user_id").alias("total_users"),
        count_if(F.col("is_registered_user")).alias("registered_user_carts"),
        count_if(~F.col("is_registered_user")).alias("guest_user_carts"),
        exact_mean(F.col("session_duration_minutes"), 0, 2, 10).alias("avg_session_duration"),
        exact_mean(F.col("total_products"), 0, 2, 10).alias("avg_products_per_cart"),
    ).withColumn("LoadDate", ntz(now)))


def category_performance(cleaned: DataFrame, now: dt.datetime) -> DataFrame:
    n = F.count(F.lit(1))
    return (valid_rows(cleaned).groupBy("category_group", "primary_category").agg(
        n.alias("total_carts"),
        count_if(is_completed()).alias("completed_carts"),
        count_if(is_abandoned()).alias("abandoned_carts"),
        percent(count_if(is_abandoned()), n).alias("abandonment_rate"),
        money(F.sum("revenue")).alias("total_revenue"),
        money(F.sum("potential_revenue")).alias("potential_revenue"),
        money(sum_if(is_abandoned(), F.col("potential_revenue"))).alias("lost_revenue"),
        ratio(unscaled_sum(F.col("revenue"), 2), count_if(is_completed()), 2, 2, 18).alias("revenue_per_completed_cart"),
        exact_mean(F.col("total_products"), 0, 2, 10).alias("avg_products_per_cart"),
        exact_mean(F.col("avg_product_price"), 2, 2, 18).alias("avg_product_price"),
        exact_mean(F.col("session_duration_minutes"), 0, 2, 10).alias("avg_session_duration"),
    ).withColumn("LoadDate", ntz(now)))


def share_of_total(count_col: str, scale: int = 2):
    """count * 100 / total over the grouped rows (a handful of groups, so one partition is fine)."""
    return percent(F.col(count_col), F.sum(count_col).over(Window.partitionBy()), scale)


def abandonment_analysis(cleaned: DataFrame, now: dt.datetime) -> DataFrame:
    rows = valid_rows(cleaned).filter(is_abandoned())
    device = folded(F.col("device_type"))
    grouped = rows.groupBy("abandonment_category").agg(
        F.count(F.lit(1)).alias("total_abandoned_carts"),
        money(F.sum("potential_revenue")).alias("total_lost_revenue"),
        exact_mean(F.col("potential_revenue"), 2, 2, 18).alias("avg_lost_cart_value"),
        exact_mean(F.col("total_products"), 0, 2, 10).alias("avg_products_in_cart"),
        exact_mean(F.col("session_duration_minutes"), 0, 2, 10).alias("avg_session_duration"),
        count_if(device == F.lit("mobile")).alias("mobile_count"),
        count_if(device == F.lit("desktop")).alias("desktop_count"),
        count_if(device == F.lit("tablet")).alias("tablet_count"),
        count_if(F.col("is_registered_user")).alias("registered_user_carts"),
        count_if(~F.col("is_registered_user")).alias("guest_user_carts"),
    )
    return grouped.select(
        "abandonment_category", "total_abandoned_carts",
        share_of_total("total_abandoned_carts").alias("percentage_of_abandonments"),
        "total_lost_revenue", "avg_lost_cart_value", "avg_products_in_cart", "avg_session_duration",
        "mobile_count", "desktop_count", "tablet_count", "registered_user_carts", "guest_user_carts",
        ntz(now).alias("LoadDate"),
    )
