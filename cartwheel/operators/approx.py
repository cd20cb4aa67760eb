"""Approximate measures: sketches that stay cheap when exact answers need a large shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.operators.summaries import valid_rows

# HyperLogLog++ relative standard deviation; 1% keeps every date well within 5%.
USERS_RSD = 0.01
# percentile_approx accuracy: rank error at most 1/accuracy of the group size.
PERCENTILE_ACCURACY = 10_000


def approx_daily_unique_users(cleaned: DataFrame) -> DataFrame:
    return (valid_rows(cleaned).groupBy(F.col("transaction_date").alias("summary_date"))
            .agg(F.approx_count_distinct("user_id", USERS_RSD).cast("double").alias("approx_users")))


def cart_value_percentiles(cleaned: DataFrame) -> DataFrame:
    rows = valid_rows(cleaned).filter(F.col("cart_value").isNotNull())
    q = F.percentile_approx("cart_value", [0.5, 0.9], PERCENTILE_ACCURACY)
    agg = rows.groupBy("category_group").agg(F.count(F.lit(1)).alias("carts"), q.alias("__q"))
    return agg.select("category_group", "carts",
                      F.col("__q")[0].cast("decimal(18,2)").alias("p50"),
                      F.col("__q")[1].cast("decimal(18,2)").alias("p90"))
