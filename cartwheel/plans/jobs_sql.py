"""Reference SQL (DuckDB) for the table-level jobs: load, write, upsert chains and refresh counts."""

from cartwheel.operators.clean_sql import cleaned_sql
from cartwheel.operators.enrich_sql import ENRICHED_EVENTS_SQL
from cartwheel.operators.merge_sql import GUARDED_UPSERTED_MAIN_SQL, LATEST_VERSIONS_SQL, UPSERTED_MAIN_SQL, upserted_main_sql
from cartwheel.operators.reports_sql import ABANDONMENT_ANALYSIS_SQL, CATEGORY_PERFORMANCE_SQL, daily_summary_body
from cartwheel.sources.landing_sql import ALL_LANDED_EVENTS_SQL, LOADED_STAGING_SQL, STAGED_ROWS_SQL

NOW_SQL = "TIMESTAMP '2025-04-01 00:00:00'"

LOAD_LANDED_BATCHES_SQL = LOADED_STAGING_SQL
WRITE_ENRICHED_BATCH_SQL = ALL_LANDED_EVENTS_SQL

JSON_ROUNDTRIP_SQL = """SELECT CAST(COUNT(*) AS BIGINT) AS rows_written, CAST(COUNT(*) AS BIGINT) AS rows_read,
  CAST(0 AS BIGINT) AS missing, CAST(0 AS BIGINT) AS extra, true AS equal FROM landed_cart_events"""

FEED_CARTS_SQL = "SELECT id, userId, products, totalProducts, totalQuantity FROM raw_carts"

SETUP_TABLES_SQL = """SELECT * FROM (VALUES
  ('cart_events', 20, 0), ('CartData_Cleaned', 29, 0), ('Daily_Summary', 17, 0),
  ('Category_Performance', 14, 0), ('Abandonment_Analysis', 13, 0), ('pipeline_run_log', 12, 0)) AS v(t, c, r)
UNION ALL SELECT 'main_cart_events', 21, COUNT(*) FROM main_cart_events"""
SETUP_TABLES_SQL = f"""SELECT CAST(t AS VARCHAR) AS table_name, CAST(c AS INTEGER) AS column_count,
  CAST(r AS BIGINT) AS row_count FROM ({SETUP_TABLES_SQL})"""

APPEND_RUN_LOG_SQL = f"""SELECT * FROM etl_run_log
UNION ALL
SELECT CAST(COALESCE(MAX(run_id), 0) + 1 AS BIGINT), {NOW_SQL}, 10, 100, 105, 10, NULL, NULL, NULL, NULL,
  'UPSERT_COMPLETED', 'Staging rows merged into main_cart_events.' FROM etl_run_log"""


def refresh_counts_sql(main: str) -> str:
    return f"""WITH cleaned AS ({cleaned_sql(main)})
SELECT CAST(COUNT(*) AS BIGINT) AS cleaned_rows,
  CAST(COUNT(DISTINCT CASE WHEN has_valid_data THEN transaction_date END) AS BIGINT) AS daily_summary_rows,
  CAST((SELECT COUNT(*) FROM (SELECT DISTINCT category_group, primary_category FROM cleaned WHERE has_valid_data))
       AS BIGINT) AS category_rows,
  CAST(COUNT(DISTINCT CASE WHEN has_valid_data AND abandoned THEN abandonment_category END) AS BIGINT)
    AS abandonment_rows,
  'REFRESH_COMPLETED' AS status, 'Analytics tables rebuilt from main_cart_events.' AS message
FROM cleaned"""


REFRESH_REPORTING_TABLES_SQL = refresh_counts_sql("main_cart_events")

_refresh_after = refresh_counts_sql(f"({UPSERTED_MAIN_SQL})")
LAYER_ROW_COUNTS_SQL = f"""WITH r AS ({_refresh_after})
SELECT 'cart_events' AS layer, CAST(COUNT(*) AS BIGINT) AS row_count FROM ({STAGED_ROWS_SQL})
UNION ALL SELECT 'main_cart_events', cleaned_rows FROM r
UNION ALL SELECT 'CartData_Cleaned', cleaned_rows FROM r
UNION ALL SELECT 'Daily_Summary', daily_summary_rows FROM r
UNION ALL SELECT 'Category_Performance', category_rows FROM r
UNION ALL SELECT 'Abandonment_Analysis', abandonment_rows FROM r"""

_EMPTY_MAIN = ("(SELECT * FROM main_cart_events WHERE false)")
DAILY_LOST_REVENUE_SQL = f"""WITH cleaned AS ({cleaned_sql('(' + upserted_main_sql(LATEST_VERSIONS_SQL, _EMPTY_MAIN) + ')')})
SELECT summary_date, total_carts, total_abandoned_carts, abandonment_rate, lost_revenue FROM (
{daily_summary_body(load_date=False)})"""

INCREMENTAL_DAILY_SUMMARY_SQL = f"""WITH cleaned AS ({cleaned_sql('(' + UPSERTED_MAIN_SQL + ')')})
{daily_summary_body(load_date=False)}"""

ENRICH_AND_MERGE_SQL = upserted_main_sql(ENRICHED_EVENTS_SQL)

# Both summaries over the main table as the guarded upsert leaves it.
_SUMMARY_COLUMNS = ("category_group", "primary_category", "abandonment_category")


def _summary_sql(name: str, sql: str) -> str:
    return f"SELECT '{name}' AS summary, * EXCLUDE (LoadDate) FROM ({sql.replace('main_cart_events', 'merged_carts')})"


SUMMARIES_AFTER_UPSERT_SQL = f"""WITH merged_carts AS ({GUARDED_UPSERTED_MAIN_SQL}), both_summaries AS (
  {_summary_sql('category', CATEGORY_PERFORMANCE_SQL)} UNION ALL BY NAME {_summary_sql('reason', ABANDONMENT_ANALYSIS_SQL)}
)
SELECT summary, {", ".join(_SUMMARY_COLUMNS)}, * EXCLUDE (summary, {", ".join(_SUMMARY_COLUMNS)}) FROM both_summaries"""
