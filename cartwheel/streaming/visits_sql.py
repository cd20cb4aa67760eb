"""Reference SQL (DuckDB) for shoppers' visits."""

from cartwheel.operators.merge_sql import RANK_ORDER_SQL
from cartwheel.sources.landing_sql import STAGED_ROWS_SQL

SHOPPER_VISITS_SQL = f"""WITH steps AS (
  SELECT *, CASE WHEN event_timestamp <= lag(event_timestamp) OVER (PARTITION BY user_id ORDER BY event_timestamp) + INTERVAL 30 MINUTE
    THEN 0 ELSE 1 END AS opens
  FROM ({STAGED_ROWS_SQL}) WHERE user_id IS NOT NULL AND cart_id IS NOT NULL AND event_timestamp IS NOT NULL
), numbered AS (
  SELECT *, sum(opens) OVER (PARTITION BY user_id ORDER BY event_timestamp) AS visit FROM steps
), carts AS (
  SELECT *, min(event_timestamp) OVER (PARTITION BY user_id, visit) AS visit_start, max(event_timestamp) OVER (PARTITION BY user_id, visit) AS visit_end
  FROM numbered QUALIFY row_number() OVER (PARTITION BY user_id, visit, cart_id ORDER BY {RANK_ORDER_SQL}) = 1
)
SELECT user_id, visit_start, visit_end, count(*) AS carts, count(*) FILTER (abandoned) AS abandoned_carts,
  CAST(coalesce(sum(revenue), 0) AS DECIMAL(28,2)) AS revenue,
  CAST(coalesce(sum(potential_revenue) FILTER (abandoned), 0) AS DECIMAL(28,2)) AS lost_revenue
FROM carts GROUP BY user_id, visit_start, visit_end"""
