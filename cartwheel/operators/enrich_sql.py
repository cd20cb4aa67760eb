"""Reference SQL (DuckDB) for cart lines, pricing, valuation, profiles and enriched events."""

from cartwheel.functions import sqltext as q
from cartwheel.functions.rules import LARGEST_SIZE, SIZE_BANDS

NOW_SQL = "TIMESTAMP '2025-04-01 00:00:00'"

_LINES = """lines AS (
  SELECT cart_id, CAST(i - 1 AS INTEGER) AS line_no, products[i].id AS product_id,
         CAST(COALESCE(products[i].quantity, 0) AS INTEGER) AS quantity
  FROM (SELECT id AS cart_id, products, unnest(generate_series(1, len(products))) AS i
        FROM raw_carts WHERE len(products) > 0)
)"""

_PRICED = """catalog AS (
  SELECT id,
    CAST(COALESCE(CAST(price AS DECIMAL(18,2)), 0) AS DECIMAL(18,2)) AS pr,
    CAST(COALESCE(CAST(discountPercentage AS DECIMAL(9,2)), 0) AS DECIMAL(9,2)) AS pct,
    category
  FROM catalog_products
),
priced AS (
  SELECT l.cart_id, l.line_no, l.product_id, l.quantity, p.id IS NOT NULL AS matched,
    CAST(CASE WHEN p.id IS NOT NULL THEN p.pr - p.pr * p.pct * 0.01 END AS DECIMAL(38,6)) AS unit_price,
    CAST(CASE WHEN p.id IS NOT NULL THEN (p.pr - p.pr * p.pct * 0.01) * l.quantity END AS DECIMAL(38,6)) AS line_total,
    CASE WHEN p.id IS NOT NULL THEN p.category END AS category
  FROM lines l LEFT JOIN catalog p ON l.product_id = p.id
)"""

_size = "CASE " + " ".join(f"WHEN cart_total < {b} THEN '{label}'" for b, label in SIZE_BANDS) + \
    f" ELSE '{LARGEST_SIZE}' END"
_t6 = "CAST(cart_total * 1000000 AS HUGEINT)"
_ROLLUP = f"""totals AS (
  SELECT c.id AS cart_id,
    CAST(COALESCE(SUM(CASE WHEN p.matched THEN p.line_total END), 0) AS DECIMAL(38,6)) AS cart_total,
    CAST(COALESCE(SUM(CASE WHEN p.matched THEN p.quantity END), 0) AS INTEGER) AS product_count
  FROM raw_carts c LEFT JOIN priced p ON p.cart_id = c.id GROUP BY c.id
),
cats AS (
  SELECT cart_id, COALESCE(category, 'Unknown') AS cat, COUNT(*) AS n FROM priced WHERE matched GROUP BY 1, 2
),
top_cat AS (
  SELECT cart_id, cat FROM (
    SELECT *, row_number() OVER (PARTITION BY cart_id ORDER BY n DESC, cat ASC) AS rn FROM cats) WHERE rn = 1
),
rollup AS (
  SELECT t.cart_id, t.cart_total, t.product_count,
    CAST(round(t.cart_total, 2) AS DECIMAL(18,2)) AS cart_value,
    CASE WHEN t.product_count > 0 THEN {q.scaled(q.half_up_div(_t6.replace('cart_total', 't.cart_total'), 't.product_count * 10000'), 2, 18)}
         ELSE CAST(0 AS DECIMAL(18,2)) END AS avg_product_price,
    {_size.replace('cart_total', 't.cart_total')} AS cart_size_category,
    COALESCE(tc.cat, 'Unknown') AS primary_category
  FROM totals t LEFT JOIN top_cat tc ON tc.cart_id = t.cart_id
)"""

CART_LINES_SQL = f"""WITH {_LINES}
SELECT cart_id, line_no, product_id, quantity FROM lines
UNION ALL
SELECT id, CAST(NULL AS INTEGER), CAST(NULL AS BIGINT), 0 FROM raw_carts WHERE products IS NULL OR len(products) = 0"""

CART_LINE_TOTALS_SQL = """SELECT id AS cart_id,
  CAST(COALESCE(len(products), 0) AS INTEGER) AS line_count,
  CAST(COALESCE((SELECT SUM(COALESCE(x.quantity, 0)) FROM (SELECT unnest(products) AS x)), 0) AS BIGINT) AS unit_count,
  (COALESCE(len(products), 0) = totalProducts AND
   COALESCE((SELECT SUM(COALESCE(x.quantity, 0)) FROM (SELECT unnest(products) AS x)), 0) = totalQuantity) AS totals_match
FROM raw_carts"""

PRICED_CART_LINES_SQL = f"""WITH {_LINES}, {_PRICED}
SELECT cart_id, line_no, product_id, quantity, matched, unit_price, line_total, category FROM priced"""

CART_VALUE_ROLLUP_SQL = f"""WITH {_LINES}, {_PRICED}, {_ROLLUP}
SELECT cart_id, cart_total, product_count, cart_value, avg_product_price, cart_size_category FROM rollup"""

CART_PRIMARY_CATEGORY_SQL = f"""WITH {_LINES}, {_PRICED}, {_ROLLUP}
SELECT cart_id, primary_category FROM rollup"""

_risk = ("CAST(LEAST(0.30 + CASE WHEN r.cart_total > 500 THEN 0.20 ELSE 0 END"
         " + CASE WHEN r.product_count > 5 THEN 0.15 ELSE 0 END"
         " + CASE WHEN lower(rtrim(s.device_type)) = 'mobile' THEN 0.15 ELSE 0 END, 0.95) AS DECIMAL(3,2))")
ABANDONMENT_RISK_SQL = f"""WITH {_LINES}, {_PRICED}, {_ROLLUP}
SELECT r.cart_id, {_risk} AS risk FROM rollup r LEFT JOIN cart_sessions s ON s.cart_id = r.cart_id"""

_PROFILES = """profiles AS (
  SELECT c.id AS cart_id, c.userId AS user_id,
    CASE WHEN u.id IS NOT NULL THEN concat_ws(' ', u.firstName, u.lastName) ELSE 'Unknown' END AS user_name,
    CASE WHEN u.id IS NOT NULL THEN u.age END AS user_age,
    CASE WHEN u.id IS NOT NULL THEN u.gender END AS user_gender
  FROM raw_carts c LEFT JOIN shop_users u ON c.userId = u.id
)"""

CARTS_WITH_USER_PROFILES_SQL = f"""WITH {_PROFILES}
SELECT cart_id, user_id, user_name, user_age, user_gender FROM profiles"""

ENRICHED_EVENTS_SQL = f"""WITH {_LINES}, {_PRICED}, {_ROLLUP}, {_PROFILES}
SELECT c.id AS cart_id, c.userId AS user_id, c.totalProducts AS total_products, c.totalQuantity AS total_quantity,
  r.cart_value, r.product_count, r.avg_product_price,
  pf.user_name, pf.user_age, pf.user_gender,
  s.device_type, s.session_duration_minutes,
  COALESCE(s.event_timestamp, {NOW_SQL}) AS event_timestamp,
  s.abandoned,
  CASE WHEN s.abandoned = true THEN s.abandonment_reason END AS abandonment_reason,
  r.cart_size_category, r.primary_category,
  CASE WHEN s.abandoned = true THEN CAST(0 AS DECIMAL(18,2)) ELSE r.cart_value END AS revenue,
  CASE WHEN s.abandoned = true THEN r.cart_value ELSE CAST(0 AS DECIMAL(18,2)) END AS potential_revenue
FROM raw_carts c
JOIN rollup r ON r.cart_id = c.id
JOIN profiles pf ON pf.cart_id = c.id
LEFT JOIN cart_sessions s ON s.cart_id = c.id"""

PRODUCT_LOSSES_SQL = f"""WITH {_LINES}, {_PRICED},
sold AS (
  SELECT p.*, COALESCE(s.abandoned, false) AS gone FROM priced p LEFT JOIN cart_sessions s ON s.cart_id = p.cart_id WHERE p.matched
)
SELECT sold.product_id, c.title, c.category, COUNT(DISTINCT cart_id) AS carts, COUNT(DISTINCT cart_id) FILTER (gone) AS abandoned_carts,
  CAST(SUM(quantity) AS BIGINT) AS units, CAST(COALESCE(SUM(quantity) FILTER (gone), 0) AS BIGINT) AS abandoned_units,
  CAST(round(COALESCE(SUM(line_total) FILTER (NOT gone), 0), 2) AS DECIMAL(28,2)) AS revenue,
  CAST(round(COALESCE(SUM(line_total) FILTER (gone), 0), 2) AS DECIMAL(28,2)) AS lost_revenue
FROM sold JOIN catalog_products c ON c.id = sold.product_id
GROUP BY sold.product_id, c.title, c.category ORDER BY lost_revenue DESC, product_id"""
