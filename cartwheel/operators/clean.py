"""Clean the main cart table into the 29-column analysis table.

Every output column is computed from the stored columns in a single
``select``: outputs reuse input names (``user_name``, ``primary_category``),
and chaining ``withColumn`` would let a later rule read an already cleaned
value. No row is dropped and no shuffle happens; the projection is narrow,
so Spark prunes the scan to the columns used.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel.functions.rules import (abandonment_category, category_group, cleaned_category, folded,
                                       is_missing_category, is_weekend, weekday_name)
from cartwheel.session import ntz

GUEST_NAME = "Guest User"
UNKNOWN = "Unknown"


def known_name(name: Column) -> Column:
    return name.isNotNull() & (folded(name) != F.lit("unknown"))


def normalized_age(age: Column) -> Column:
    """Age rounded half away from zero to an integer; NULL when it does not fit an int."""
    return F.round(age, 0).try_cast("int")


def _points(cond: Column) -> Column:
    return F.when(F.coalesce(cond, F.lit(False)), F.lit(20)).otherwise(F.lit(0))


def valid_cart() -> Column:
    """Value, unit count and line count all above 0; NULL counts as 0."""
    zero = F.lit(0)
    return ((F.coalesce(F.col("cart_value"), zero) > 0)
            & (F.coalesce(F.col("product_count"), zero) > 0)
            & (F.coalesce(F.col("total_products"), zero) > 0))


def guest_identity() -> list[Column]:
    """``user_name`` ('Guest User' unless the name is known) and ``is_registered_user``."""
    name = F.col("user_name")
    return [F.when(known_name(name), name).otherwise(F.lit(GUEST_NAME)).alias("user_name"),
            F.coalesce(known_name(name), F.lit(False)).alias("is_registered_user")]


def calendar_fields(first_loaded_at: str = "first_loaded_at") -> list[Column]:
    """Date, hour, English weekday and weekend flag of the event time, else the first load time."""
    when = F.coalesce(F.col("event_timestamp"), F.col(first_loaded_at))
    day = F.to_date(when)
    return [day.alias("transaction_date"), F.hour(when).alias("transaction_hour"),
            weekday_name(day).alias("day_of_week"), is_weekend(day).alias("is_weekend")]


def filled(col: str, default) -> Column:
    """A column with NULL replaced by a default."""
    return F.coalesce(F.col(col), default).alias(col)


def quality_score() -> Column:
    """20 points each: known name, age present, positive value, positive units, known category."""
    return (_points(known_name(F.col("user_name")))
            + _points(F.col("user_age").isNotNull())
            + _points(F.col("cart_value") > 0)
            + _points(F.col("product_count") > 0)
            + _points(~is_missing_category(F.col("primary_category")))).cast("int")


def clean_carts(main: DataFrame, now: dt.datetime) -> DataFrame:
    """The 29-column cleaned table; every expression reads the stored columns."""
    registered_name, registered = guest_identity()
    date, hour, weekday, weekend = calendar_fields()
    zero_money = F.lit(0).cast("decimal(18,2)")
    return main.select(
        F.col("cart_id").cast("long").alias("cart_id"),
        F.col("user_id").cast("long").alias("user_id"),
        registered_name,
        normalized_age(F.col("user_age")).alias("user_age"),
        filled("user_gender", F.lit(UNKNOWN)),
        registered,
        "total_products",
        "total_quantity",
        "cart_value",
        "product_count",
        "avg_product_price",
        filled("device_type", F.lit(UNKNOWN)),
        "session_duration_minutes",
        "event_timestamp",
        date, hour, weekday, weekend,
        filled("abandoned", F.lit(False)),
        "abandonment_reason",
        abandonment_category(F.col("abandoned"), F.col("abandonment_reason")).alias("abandonment_category"),
        filled("cart_size_category", F.lit(UNKNOWN)),
        cleaned_category(F.col("primary_category")).alias("primary_category"),
        category_group(F.col("primary_category")).alias("category_group"),
        filled("revenue", zero_money),
        filled("potential_revenue", zero_money),
        valid_cart().alias("has_valid_data"),
        quality_score().alias("data_quality_score"),
        ntz(now).alias("LoadDate"),
    )
