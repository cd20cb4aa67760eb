"""Reference SQL (DuckDB) for cart histories, later purchases and the effect of follow-ups."""

from cartwheel.operators.clean_sql import cleaned_sql
from cartwheel.operators.merge_sql import EVENT_LIST_SQL, RANK_ORDER_SQL
from cartwheel.sources.landing_sql import BATCH_FILE_FILTER_SQL, STAGED_ROWS_SQL, TYPED_EVENT_COLUMNS_SQL

_LOWEST_FIRST = RANK_ORDER_SQL.replace("DESC NULLS LAST", "ASC NULLS FIRST")

CART_VERSION_HISTORY_SQL = f"""WITH versions AS (
  SELECT {TYPED_EVENT_COLUMNS_SQL}, source_file FROM landed_cart_events
  WHERE {BATCH_FILE_FILTER_SQL} AND cart_id IS NOT NULL
), kept AS (
  SELECT * FROM versions QUALIFY row_number() OVER (PARTITION BY cart_id, source_file ORDER BY {RANK_ORDER_SQL}) = 1
)
SELECT {EVENT_LIST_SQL}, source_file, CAST(row_number() OVER w AS INTEGER) AS version_no,
  lead(event_timestamp) OVER w AS valid_to, lead(cart_id) OVER w IS NULL AS is_current
FROM kept WINDOW w AS (PARTITION BY cart_id ORDER BY {_LOWEST_FIRST}, source_file)"""

LATER_PURCHASES_SQL = f"""WITH carts AS (
  SELECT * FROM ({cleaned_sql('main_cart_events')}) WHERE has_valid_data AND user_id IS NOT NULL AND event_timestamp IS NOT NULL
)
SELECT a.cart_id, a.user_id, a.abandonment_category, a.event_timestamp AS left_at, a.potential_revenue AS lost_revenue,
  p.cart_id AS next_cart_id, p.event_timestamp AS next_purchase_at, p.revenue AS next_revenue
FROM carts a LEFT JOIN carts p ON p.user_id = a.user_id AND NOT p.abandoned AND p.event_timestamp > a.event_timestamp
WHERE a.abandoned
QUALIFY row_number() OVER (PARTITION BY a.cart_id ORDER BY p.event_timestamp NULLS LAST, p.cart_id) = 1"""


def _state_sql(compared: str) -> str:
    return f"""SELECT s.cart_id, s.action, COALESCE(v.abandoned, false) AS abandoned, COALESCE(v.revenue, 0) AS revenue,
    COALESCE(v.potential_revenue, 0) AS lost
  FROM sent s JOIN versions v ON v.cart_id = s.cart_id AND v.event_timestamp {compared} s.sent_at
  QUALIFY row_number() OVER (PARTITION BY s.cart_id, s.action ORDER BY {RANK_ORDER_SQL.replace('cart_id', 'v.cart_id')}) = 1"""


def _total(value: str, where: str) -> str:
    return f"CAST(COALESCE(SUM({value}) FILTER ({where}), 0) AS DECIMAL(28,2))"


RECOVERY_UPLIFT_SQL = f"""WITH sent AS (
  SELECT cart_id, COALESCE(action, 'Unknown') AS action, MIN(sent_at) AS sent_at FROM recovery_actions
  WHERE sent_at IS NOT NULL GROUP BY ALL
), versions AS (
  SELECT {EVENT_LIST_SQL} FROM ({STAGED_ROWS_SQL}) UNION ALL SELECT {EVENT_LIST_SQL} FROM main_cart_events
), earlier AS ({_state_sql('<=')}), later AS ({_state_sql('>')}),
pairs AS (
  SELECT s.action, COALESCE(b.abandoned, false) AS followed, b.lost AS lost_before,
    CASE WHEN l.cart_id IS NULL THEN b.abandoned ELSE l.abandoned END AS still,
    CASE WHEN l.cart_id IS NULL THEN b.lost ELSE l.lost END AS lost_after, l.revenue
  FROM sent s LEFT JOIN earlier b ON b.cart_id = s.cart_id AND b.action = s.action
    LEFT JOIN later l ON l.cart_id = s.cart_id AND l.action = s.action
)
SELECT action, COUNT(*) FILTER (followed) AS followed_up_carts, COUNT(*) FILTER (followed AND NOT still) AS recovered_carts,
  {_total('lost_before', 'followed')} AS lost_before, {_total('lost_after', 'followed AND still')} AS lost_after,
  {_total('lost_before', 'followed AND NOT still')} AS recovered_lost_before,
  {_total('revenue', 'followed AND NOT still')} AS recovered_revenue
FROM pairs GROUP BY action"""

TIME_TO_NEXT_PURCHASE_SQL = f"""WITH last_event AS (
  SELECT max(event_timestamp) AS latest FROM ({cleaned_sql('main_cart_events')}) WHERE has_valid_data AND user_id IS NOT NULL
), waits AS (
  SELECT abandonment_category, next_cart_id IS NOT NULL AS back,
    CAST(epoch_us(COALESCE(next_purchase_at, latest)) - epoch_us(left_at) AS BIGINT) // 86400000000 AS days
  FROM ({LATER_PURCHASES_SQL}), last_event
), steps AS (
  SELECT w.abandonment_category, w.days, COUNT(*) AS returned,
    (SELECT COUNT(*) FROM waits o WHERE o.abandonment_category = w.abandonment_category AND o.days >= w.days) AS at_risk
  FROM waits w WHERE back GROUP BY ALL
)
SELECT abandonment_category, CAST(days AS INTEGER) AS days, at_risk, returned,
  list_reduce(list_prepend(CAST(1 AS DOUBLE), list(1 - returned / at_risk) OVER (PARTITION BY abandonment_category ORDER BY days)), lambda a, b: a * b) AS share_away
FROM steps"""

SHARED_ACCOUNTS_SQL = """WITH sessions AS (
  SELECT cart_id, user_id, event_timestamp - to_minutes(session_duration_minutes) AS starts, event_timestamp AS ends
  FROM main_cart_events WHERE user_id IS NOT NULL AND event_timestamp IS NOT NULL AND session_duration_minutes > 0
), compared AS (
  SELECT s.cart_id, s.user_id, s.starts, COUNT(*) FILTER (o.cart_id <> s.cart_id) AS others,
    COUNT(*) FILTER (o.starts <= s.starts) AS at_start
  FROM sessions s JOIN sessions o ON o.user_id = s.user_id AND o.starts < s.ends AND s.starts < o.ends GROUP BY ALL
)
SELECT user_id, COUNT(*) AS sessions, COUNT(*) FILTER (others > 0) AS overlapping_sessions, MAX(at_start) AS most_at_once,
  arg_min(starts, (-at_start, starts)) AS most_since
FROM compared GROUP BY user_id"""
