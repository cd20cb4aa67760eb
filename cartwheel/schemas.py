"""Declared schemas of every input, stored table and batch file.

Readers always take one of these; nothing is inferred.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)

# The 19 fields of an enriched cart event, in file and table order.
EVENT_FIELDS: list[tuple[str, T.DataType]] = [
    ("cart_id", T.LongType()),
    ("user_id", T.LongType()),
    ("total_products", T.IntegerType()),
    ("total_quantity", T.IntegerType()),
    ("cart_value", MONEY),
    ("product_count", T.IntegerType()),
    ("avg_product_price", MONEY),
    ("user_name", T.StringType()),
    ("user_age", T.DoubleType()),
    ("user_gender", T.StringType()),
    ("device_type", T.StringType()),
    ("session_duration_minutes", T.IntegerType()),
    ("event_timestamp", T.TimestampNTZType()),
    ("abandoned", T.BooleanType()),
    ("abandonment_reason", T.StringType()),
    ("cart_size_category", T.StringType()),
    ("primary_category", T.StringType()),
    ("revenue", MONEY),
    ("potential_revenue", MONEY),
]
EVENT_COLUMNS = [name for name, _ in EVENT_FIELDS]
# Every event field except the key; an upsert overwrites exactly these.
PAYLOAD_COLUMNS = EVENT_COLUMNS[1:]


def _struct(fields: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


EVENT = _struct(EVENT_FIELDS)
STAGING = _struct(EVENT_FIELDS + [("staging_load_date", T.TimestampNTZType())])
TRACKING_FIELDS = [("first_loaded_at", T.TimestampNTZType()), ("last_updated_at", T.TimestampNTZType())]
MAIN = _struct(EVENT_FIELDS + TRACKING_FIELDS)

CLEANED = _struct([
    ("cart_id", T.LongType()),
    ("user_id", T.LongType()),
    ("user_name", T.StringType()),
    ("user_age", T.IntegerType()),
    ("user_gender", T.StringType()),
    ("is_registered_user", T.BooleanType()),
    ("total_products", T.IntegerType()),
    ("total_quantity", T.IntegerType()),
    ("cart_value", MONEY),
    ("product_count", T.IntegerType()),
    ("avg_product_price", MONEY),
    ("device_type", T.StringType()),
    ("session_duration_minutes", T.IntegerType()),
    ("event_timestamp", T.TimestampNTZType()),
    ("transaction_date", T.DateType()),
    ("transaction_hour", T.IntegerType()),
    ("day_of_week", T.StringType()),
    ("is_weekend", T.BooleanType()),
    ("abandoned", T.BooleanType()),
    ("abandonment_reason", T.StringType()),
    ("abandonment_category", T.StringType()),
    ("cart_size_category", T.StringType()),
    ("primary_category", T.StringType()),
    ("category_group", T.StringType()),
    ("revenue", MONEY),
    ("potential_revenue", MONEY),
    ("has_valid_data", T.BooleanType()),
    ("data_quality_score", T.IntegerType()),
    ("LoadDate", T.TimestampNTZType()),
])

RATE = T.DecimalType(5, 2)
AVG10 = T.DecimalType(10, 2)

DAILY_SUMMARY = _struct([
    ("summary_date", T.DateType()),
    ("total_carts", T.LongType()),
    ("total_completed_carts", T.LongType()),
    ("total_abandoned_carts", T.LongType()),
    ("abandonment_rate", RATE),
    ("completion_rate", RATE),
    ("total_revenue", MONEY),
    ("total_potential_revenue", MONEY),
    ("lost_revenue", MONEY),
    ("avg_cart_value", MONEY),
    ("avg_completed_cart_value", MONEY),
    ("total_users", T.LongType()),
    ("registered_user_carts", T.LongType()),
    ("guest_user_carts", T.LongType()),
    ("avg_session_duration", AVG10),
    ("avg_products_per_cart", AVG10),
    ("LoadDate", T.TimestampNTZType()),
])

CATEGORY_PERFORMANCE = _struct([
    ("category_group", T.StringType()),
    ("primary_category", T.StringType()),
    ("total_carts", T.LongType()),
    ("completed_carts", T.LongType()),
    ("abandoned_carts", T.LongType()),
    ("abandonment_rate", RATE),
    ("total_revenue", MONEY),
    ("potential_revenue", MONEY),
    ("lost_revenue", MONEY),
    ("revenue_per_completed_cart", MONEY),
    ("avg_products_per_cart", AVG10),
    ("avg_product_price", MONEY),
    ("avg_session_duration", AVG10),
    ("LoadDate", T.TimestampNTZType()),
])

ABANDONMENT_ANALYSIS = _struct([
    ("abandonment_category", T.StringType()),
    ("total_abandoned_carts", T.LongType()),
    ("percentage_of_abandonments", RATE),
    ("total_lost_revenue", MONEY),
    ("avg_lost_cart_value", MONEY),
    ("avg_products_in_cart", AVG10),
    ("avg_session_duration", AVG10),
    ("mobile_count", T.LongType()),
    ("desktop_count", T.LongType()),
    ("tablet_count", T.LongType()),
    ("registered_user_carts", T.LongType()),
    ("guest_user_carts", T.LongType()),
    ("LoadDate", T.TimestampNTZType()),
])

RUN_LOG = _struct([
    ("run_id", T.LongType()),
    ("run_time", T.TimestampNTZType()),
    ("staging_rows", T.LongType()),
    ("main_rows_before", T.LongType()),
    ("main_rows_after", T.LongType()),
    ("inserted_or_updated_rows", T.LongType()),
    ("cleaned_rows", T.LongType()),
    ("daily_summary_rows", T.LongType()),
    ("category_rows", T.LongType()),
    ("abandonment_rows", T.LongType()),
    ("status", T.StringType()),
    ("message", T.StringType()),
])

# Storage table name -> declared schema, in creation order.
TABLES: dict[str, T.StructType] = {
    "cart_events": STAGING,
    "main_cart_events": MAIN,
    "CartData_Cleaned": CLEANED,
    "Daily_Summary": DAILY_SUMMARY,
    "Category_Performance": CATEGORY_PERFORMANCE,
    "Abandonment_Analysis": ABANDONMENT_ANALYSIS,
    "pipeline_run_log": RUN_LOG,
}

# Raw entities of the shop's product, user and cart feeds.
LINE = T.StructType([T.StructField("id", T.LongType()), T.StructField("quantity", T.IntegerType())])
CARTS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("userId", T.LongType()),
    T.StructField("products", T.ArrayType(LINE)),
    T.StructField("totalProducts", T.IntegerType()),
    T.StructField("totalQuantity", T.IntegerType()),
])
PRODUCTS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("discountPercentage", T.DoubleType()),
    T.StructField("category", T.StringType()),
])
USERS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("firstName", T.StringType()),
    T.StructField("lastName", T.StringType()),
    T.StructField("age", T.DoubleType()),
    T.StructField("gender", T.StringType()),
])
ENTITIES: dict[str, T.StructType] = {"carts": CARTS, "products": PRODUCTS, "users": USERS}
