"""Reference SQL (DuckDB) for the cleaned cart table, classification and category mapping."""

from cartwheel.functions.rules import CATEGORY_GROUPS, REASON_RULES

AS_OF_SQL = "TIMESTAMP '2025-04-01 00:00:00'"


def _known(col: str) -> str:
    return f"({col} IS NOT NULL AND lower(rtrim({col})) <> 'unknown')"


def _missing_category(col: str) -> str:
    return f"({col} IS NULL OR lower(rtrim({col})) = 'unknown')"


def reason_category_sql(abandoned: str, reason: str) -> str:
    parts = [f"CASE WHEN {abandoned} IS NULL OR NOT {abandoned} THEN 'Completed Cart'"]
    for words, label in REASON_RULES:
        cond = " OR ".join(f"contains(lower({reason}), '{w}')" for w in words)
        parts.append(f"WHEN {cond} THEN '{label}'")
    parts.append("ELSE 'Other' END")
    return " ".join(parts)


def category_group_sql(col: str) -> str:
    parts = [f"CASE WHEN {_missing_category(col)} THEN 'Uncategorized'"]
    for group, slugs in CATEGORY_GROUPS.items():
        listed = ", ".join(f"'{s}'" for s in slugs)
        parts.append(f"WHEN lower(rtrim({col})) IN ({listed}) THEN '{group}'")
    parts.append("ELSE 'Other' END")
    return " ".join(parts)


def cleaned_category_sql(col: str) -> str:
    return f"CASE WHEN {_missing_category(col)} THEN 'Uncategorized' ELSE {col} END"


def cleaned_sql(source: str, now: str = AS_OF_SQL) -> str:
    """The 29 cleaned columns over a relation with the main table's columns."""
    t = "COALESCE(event_timestamp, first_loaded_at)"
    score = " + ".join([
        f"CASE WHEN {_known('user_name')} THEN 20 ELSE 0 END",
        "CASE WHEN user_age IS NOT NULL THEN 20 ELSE 0 END",
        "CASE WHEN cart_value > 0 THEN 20 ELSE 0 END",
        "CASE WHEN product_count > 0 THEN 20 ELSE 0 END",
        f"CASE WHEN NOT {_missing_category('primary_category')} THEN 20 ELSE 0 END",
    ])
    return f"""SELECT
  CAST(cart_id AS BIGINT) AS cart_id,
  CAST(user_id AS BIGINT) AS user_id,
  CASE WHEN {_known('user_name')} THEN user_name ELSE 'Guest User' END AS user_name,
  TRY_CAST(round(user_age) AS INTEGER) AS user_age,
  COALESCE(user_gender, 'Unknown') AS user_gender,
  COALESCE({_known('user_name')}, false) AS is_registered_user,
  total_products, total_quantity, cart_value, product_count, avg_product_price,
  COALESCE(device_type, 'Unknown') AS device_type,
  session_duration_minutes, event_timestamp,
  CAST({t} AS DATE) AS transaction_date,
  CAST(hour({t}) AS INTEGER) AS transaction_hour,
  dayname({t}) AS day_of_week,
  dayofweek({t}) IN (0, 6) AS is_weekend,
  COALESCE(abandoned, false) AS abandoned,
  abandonment_reason,
  {reason_category_sql('abandoned', 'abandonment_reason')} AS abandonment_category,
  COALESCE(cart_size_category, 'Unknown') AS cart_size_category,
  {cleaned_category_sql('primary_category')} AS primary_category,
  {category_group_sql('primary_category')} AS category_group,
  CAST(COALESCE(revenue, 0) AS DECIMAL(18,2)) AS revenue,
  CAST(COALESCE(potential_revenue, 0) AS DECIMAL(18,2)) AS potential_revenue,
  (COALESCE(cart_value, 0) > 0 AND COALESCE(product_count, 0) > 0 AND COALESCE(total_products, 0) > 0) AS has_valid_data,
  CAST({score} AS INTEGER) AS data_quality_score,
  {now} AS LoadDate
FROM {source}"""


CLEANED_CARTS_SQL = cleaned_sql("main_cart_events")

REASON_CLASSIFICATION_SQL = f"""SELECT abandoned, abandonment_reason,
  {reason_category_sql('abandoned', 'abandonment_reason')} AS abandonment_category,
  CAST(COUNT(*) AS BIGINT) AS carts
FROM main_cart_events GROUP BY abandoned, abandonment_reason"""

CATEGORY_GROUP_MAPPING_SQL = f"""SELECT primary_category,
  {cleaned_category_sql('primary_category')} AS cleaned_category,
  {category_group_sql('primary_category')} AS category_group,
  CAST(COUNT(*) AS BIGINT) AS carts
FROM main_cart_events GROUP BY primary_category"""
