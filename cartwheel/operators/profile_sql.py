"""Reference SQL (DuckDB) for batch figures, landed-file checks and rule checks over landed events."""

from cartwheel.functions import sqltext as q
from cartwheel.functions.rules import LARGEST_SIZE, SIZE_BANDS
from cartwheel.sources.landing_sql import ALL_LANDED_EVENTS_SQL, BATCH_FILE_FILTER_SQL, TYPED_EVENT_COLUMNS_SQL

_EVENTS = f"WITH events AS ({ALL_LANDED_EVENTS_SQL})\n"


def summary_measures_sql() -> str:
    return f"""CAST(COUNT(*) AS BIGINT) AS total_rows,
  CAST(COUNT(DISTINCT cart_id) AS BIGINT) AS unique_carts,
  COALESCE({q.percent(q.count_if('abandoned = true'), 'COUNT(abandoned)', 1, 4)}, CAST(0 AS DECIMAL(4,1))) AS abandonment_pct,
  CAST(COALESCE(SUM(revenue), 0) AS DECIMAL(28,2)) AS revenue,
  CAST(COALESCE(SUM(potential_revenue), 0) AS DECIMAL(28,2)) AS lost_revenue"""


BATCH_SUMMARY_SQL = _EVENTS + f"SELECT {summary_measures_sql()} FROM events"

ABANDONMENT_BY_DEVICE_SQL = _EVENTS + f"""SELECT device_type,
  CAST(COUNT(abandoned) AS BIGINT) AS flagged,
  CAST(COUNT(CASE WHEN abandoned = true THEN 1 END) AS BIGINT) AS abandoned,
  {q.percent("COUNT(CASE WHEN abandoned = true THEN 1 END)", 'COUNT(*)', 1, 4)} AS abandoned_pct
FROM events WHERE device_type IS NOT NULL GROUP BY device_type"""

REVENUE_BY_CART_SIZE_SQL = _EVENTS + """SELECT cart_size_category,
  CAST(COALESCE(SUM(revenue), 0) AS DECIMAL(28,2)) AS revenue
FROM events WHERE cart_size_category IS NOT NULL GROUP BY cart_size_category
ORDER BY revenue DESC, cart_size_category"""

TOP_ABANDONMENT_REASONS_SQL = _EVENTS + """SELECT abandonment_reason, CAST(COUNT(*) AS BIGINT) AS occurrences
FROM events WHERE abandoned = true AND abandonment_reason IS NOT NULL
GROUP BY abandonment_reason ORDER BY occurrences DESC, abandonment_reason LIMIT 5"""

RECENT_RUNS_SQL = "SELECT * FROM etl_run_log ORDER BY run_id DESC LIMIT 20"

_name = "regexp_extract(source_file, '([^/]*)$', 1)"
_stamp = rf"regexp_extract({_name}, '^enriched_carts_(\d{{8}}_\d{{6}})\.json$', 1)"
_bt = f"CASE WHEN {_stamp} <> '' THEN CAST(strptime({_stamp}, '%Y%m%d_%H%M%S') AS TIMESTAMP) END"
LANDED_BATCH_VALIDATION_SQL = f"""WITH typed AS (SELECT {TYPED_EVENT_COLUMNS_SQL}, source_file FROM landed_cart_events),
per_file AS (
  SELECT source_file, COUNT(*) AS records,
    COUNT(*) FILTER (WHERE cart_id IS NULL) AS null_keys,
    COUNT(*) FILTER (WHERE event_timestamp IS NULL) AS null_times,
    COUNT(*) FILTER (WHERE event_timestamp < ({_bt}) - INTERVAL 1 HOUR) AS late,
    MIN(event_timestamp) AS min_t, MAX(event_timestamp) AS max_t
  FROM typed GROUP BY source_file
),
distinct_rows AS (SELECT source_file, COUNT(*) AS d FROM (SELECT DISTINCT * FROM typed) GROUP BY source_file)
SELECT p.source_file,
  regexp_matches({_name.replace('source_file', 'p.source_file')}, '^enriched_carts_.*\\.json$') AS matches_pattern,
  {_bt.replace('source_file', 'p.source_file')} AS batch_time,
  CAST(p.records AS BIGINT) AS records, CAST(p.null_keys AS BIGINT) AS null_key_records,
  CAST(p.records - d.d AS BIGINT) AS repeated_records, CAST(p.null_times AS BIGINT) AS null_time_records,
  CAST(p.late AS BIGINT) AS late_records, p.min_t AS min_event_time, p.max_t AS max_event_time
FROM per_file p JOIN distinct_rows d ON p.source_file = d.source_file"""

_size = "CASE " + " ".join(f"WHEN cart_value < {b} THEN '{label}'" for b, label in SIZE_BANDS) + \
    f" ELSE '{LARGEST_SIZE}' END"
EVENT_RULE_VIOLATIONS_SQL = _EVENTS + f"""SELECT 'revenue_split' AS rule,
  CAST(COUNT(*) FILTER (WHERE abandoned IS NOT NULL AND revenue IS NOT NULL AND potential_revenue IS NOT NULL
                        AND cart_value IS NOT NULL) AS BIGINT) AS checked,
  CAST(COUNT(*) FILTER (WHERE abandoned IS NOT NULL AND revenue IS NOT NULL AND potential_revenue IS NOT NULL
                        AND cart_value IS NOT NULL AND NOT (CASE WHEN abandoned THEN revenue = 0 AND potential_revenue = cart_value
                        ELSE revenue = cart_value AND potential_revenue = 0 END)) AS BIGINT) AS violations
FROM events
UNION ALL
SELECT 'size_band',
  CAST(COUNT(*) FILTER (WHERE cart_size_category IS NOT NULL AND cart_value IS NOT NULL) AS BIGINT),
  CAST(COUNT(*) FILTER (WHERE cart_size_category IS NOT NULL AND cart_value IS NOT NULL
                        AND cart_size_category <> {_size}) AS BIGINT)
FROM events
UNION ALL
SELECT 'reason_without_abandon', CAST(COUNT(abandoned) AS BIGINT),
  CAST(COUNT(*) FILTER (WHERE abandoned = false AND abandonment_reason IS NOT NULL) AS BIGINT)
FROM events
UNION ALL
SELECT 'units_over_total',
  CAST(COUNT(*) FILTER (WHERE product_count IS NOT NULL AND total_quantity IS NOT NULL) AS BIGINT),
  CAST(COUNT(*) FILTER (WHERE product_count > total_quantity) AS BIGINT)
FROM events"""

_STAGED_WITH_FILE = f"""SELECT {TYPED_EVENT_COLUMNS_SQL}, source_file FROM landed_cart_events WHERE {BATCH_FILE_FILTER_SQL}"""

STREAM_FILE_SUMMARIES_SQL = f"""SELECT source_file, {summary_measures_sql()}
FROM ({_STAGED_WITH_FILE}) GROUP BY source_file"""

STREAM_HOURLY_ABANDONMENT_SQL = f"""SELECT CAST(event_timestamp AS DATE) AS event_date,
  CAST(hour(event_timestamp) AS INTEGER) AS event_hour,
  CAST(COUNT(*) AS BIGINT) AS events,
  CAST(COUNT(*) FILTER (WHERE abandoned = true) AS BIGINT) AS abandoned_events,
  CAST(COALESCE(SUM(revenue), 0) AS DECIMAL(28,2)) AS revenue,
  CAST(COALESCE(SUM(potential_revenue), 0) AS DECIMAL(28,2)) AS potential_revenue
FROM ({_STAGED_WITH_FILE}) WHERE event_timestamp IS NOT NULL GROUP BY 1, 2"""
