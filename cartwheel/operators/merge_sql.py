"""Reference SQL (DuckDB) for deduplication, upserts and their audits."""

from cartwheel.operators.merge import RANK_FIELDS
from cartwheel.schemas import EVENT_COLUMNS, PAYLOAD_COLUMNS
from cartwheel.sources.landing_sql import STAGED_ROWS_SQL, TYPED_EVENT_COLUMNS_SQL, BATCH_FILE_FILTER_SQL

NOW_SQL = "TIMESTAMP '2025-04-01 00:00:00'"
RANK_ORDER_SQL = ", ".join(f"{c} DESC NULLS LAST" for c in RANK_FIELDS)
EVENT_LIST_SQL = ", ".join(EVENT_COLUMNS)


def winners_sql(staged: str) -> str:
    return f"""SELECT {EVENT_LIST_SQL} FROM (
  SELECT *, row_number() OVER (PARTITION BY cart_id ORDER BY {RANK_ORDER_SQL}) AS rn
  FROM ({staged}) WHERE cart_id IS NOT NULL) WHERE rn = 1"""


LATEST_VERSIONS_SQL = winners_sql(STAGED_ROWS_SQL)


def upserted_main_sql(winners: str, main: str = "main_cart_events", now: str = NOW_SQL) -> str:
    cols = ",\n  ".join(f"CASE WHEN s.cart_id IS NOT NULL THEN s.{c} ELSE t.{c} END AS {c}" for c in PAYLOAD_COLUMNS)
    return f"""SELECT COALESCE(t.cart_id, s.cart_id) AS cart_id,
  {cols},
  CASE WHEN t.cart_id IS NOT NULL THEN t.first_loaded_at ELSE {now} END AS first_loaded_at,
  CASE WHEN s.cart_id IS NOT NULL THEN {now} ELSE t.last_updated_at END AS last_updated_at
FROM {main} t FULL OUTER JOIN ({winners}) s ON t.cart_id = s.cart_id"""


UPSERTED_MAIN_SQL = upserted_main_sql(LATEST_VERSIONS_SQL)

# Stored rows compete with the winners; on an exact tie the staged row is applied.
GUARDED_UPSERTED_MAIN_SQL = f"""WITH cand AS (
  SELECT {EVENT_LIST_SQL}, first_loaded_at, last_updated_at, 0 AS staged FROM main_cart_events
  UNION ALL
  SELECT {EVENT_LIST_SQL}, NULL, NULL, 1 FROM ({LATEST_VERSIONS_SQL})
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY cart_id ORDER BY {RANK_ORDER_SQL}, staged DESC) AS rn,
         max(CASE WHEN staged = 0 THEN first_loaded_at END) OVER (PARTITION BY cart_id) AS stored_first
  FROM cand
)
SELECT {EVENT_LIST_SQL},
  CASE WHEN staged = 1 THEN COALESCE(stored_first, {NOW_SQL}) ELSE first_loaded_at END AS first_loaded_at,
  CASE WHEN staged = 1 THEN {NOW_SQL} ELSE last_updated_at END AS last_updated_at
FROM ranked WHERE rn = 1"""

UPSERT_COUNTS_SQL = f"""SELECT
  (SELECT CAST(COUNT(*) AS BIGINT) FROM ({STAGED_ROWS_SQL})) AS staging_rows,
  (SELECT CAST(COUNT(*) AS BIGINT) FROM main_cart_events) AS main_rows_before,
  (SELECT CAST(COUNT(*) AS BIGINT) FROM (SELECT cart_id FROM main_cart_events UNION
     SELECT cart_id FROM ({STAGED_ROWS_SQL}) WHERE cart_id IS NOT NULL)) AS main_rows_after,
  (SELECT CAST(COUNT(DISTINCT cart_id) AS BIGINT) FROM ({STAGED_ROWS_SQL})) AS inserted_or_updated_rows"""

STAGING_REJECTS_SQL = f"""WITH staged AS (
  SELECT {TYPED_EVENT_COLUMNS_SQL}, source_file FROM landed_cart_events WHERE {BATCH_FILE_FILTER_SQL}
)
SELECT {EVENT_LIST_SQL}, source_file, 'NULL_KEY' AS reject_reason FROM staged WHERE cart_id IS NULL
UNION ALL
SELECT {EVENT_LIST_SQL}, source_file, 'SUPERSEDED' FROM (
  SELECT *, row_number() OVER (PARTITION BY cart_id ORDER BY {RANK_ORDER_SQL}, source_file DESC NULLS LAST) AS rn
  FROM staged WHERE cart_id IS NOT NULL) WHERE rn > 1"""

_DIFFERS = " OR ".join(f"s.{c} IS DISTINCT FROM t.{c}" for c in PAYLOAD_COLUMNS)
UPSERT_CHANGE_AUDIT_SQL = f"""SELECT s.cart_id,
  CASE WHEN t.cart_id IS NOT NULL THEN 'UPDATE' ELSE 'INSERT' END AS action,
  CASE WHEN t.cart_id IS NOT NULL THEN ({_DIFFERS}) ELSE true END AS changed,
  CASE WHEN t.cart_id IS NOT NULL THEN COALESCE(s.event_timestamp < t.event_timestamp, false) ELSE false END
    AS older_than_stored
FROM ({LATEST_VERSIONS_SQL}) s LEFT JOIN main_cart_events t ON s.cart_id = t.cart_id"""

CART_ID_COLLISIONS_SQL = f"""SELECT cart_id, CAST(COUNT(DISTINCT user_id) AS BIGINT) AS user_count,
  CAST(COUNT(*) AS BIGINT) AS row_count
FROM (SELECT cart_id, user_id FROM ({STAGED_ROWS_SQL}) WHERE cart_id IS NOT NULL
      UNION ALL SELECT cart_id, user_id FROM main_cart_events)
GROUP BY cart_id HAVING COUNT(DISTINCT user_id) > 1"""
