"""Reference SQL (DuckDB) for the reminders of abandoned carts."""

from cartwheel.operators.merge_sql import RANK_ORDER_SQL
from cartwheel.sources.landing_sql import STAGED_ROWS_SQL

CART_REMINDERS_SQL = f"""WITH versions AS (
  SELECT * FROM ({STAGED_ROWS_SQL}) WHERE cart_id IS NOT NULL AND event_timestamp IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY cart_id, event_timestamp ORDER BY {RANK_ORDER_SQL}) = 1
), followed AS (
  SELECT *, lead(event_timestamp) OVER (PARTITION BY cart_id ORDER BY event_timestamp) AS next_at,
    event_timestamp + INTERVAL 24 HOUR AS due_at, max(event_timestamp) OVER () AS latest
  FROM versions
)
SELECT cart_id, event_timestamp AS left_at, due_at, user_id, potential_revenue FROM followed
WHERE abandoned AND (next_at IS NULL OR next_at > due_at) AND due_at <= latest"""
