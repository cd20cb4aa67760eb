"""Every table-level job agrees with its reference SQL (DuckDB over the same Parquet tables)."""

import os

import pytest

from cartwheel.operators import clean_sql, enrich_sql, merge_sql, profile_sql, reports_sql, timelines_sql
from cartwheel.plans import jobs, jobs_sql
from oracle import compare, duck

CASES = {
    "enriched_events": (jobs.enriched_events, enrich_sql.ENRICHED_EVENTS_SQL, False),
    "enrich_hourly_carts": (jobs.enrich_hourly_carts, enrich_sql.ENRICHED_EVENTS_SQL, False),
    "upsert_main_carts": (jobs.upsert_main_carts, merge_sql.UPSERTED_MAIN_SQL, False),
    "refresh_reporting_tables": (jobs.refresh_reporting_tables, jobs_sql.REFRESH_REPORTING_TABLES_SQL, False),
    "write_enriched_batch": (jobs.write_enriched_batch, jobs_sql.WRITE_ENRICHED_BATCH_SQL, False),
    "cart_lines": (jobs.cart_lines, enrich_sql.CART_LINES_SQL, False),
    "cart_line_totals": (jobs.cart_line_totals, enrich_sql.CART_LINE_TOTALS_SQL, False),
    "priced_cart_lines": (jobs.priced_cart_lines, enrich_sql.PRICED_CART_LINES_SQL, False),
    "cart_value_rollup": (jobs.cart_value_rollup, enrich_sql.CART_VALUE_ROLLUP_SQL, False),
    "cart_primary_category": (jobs.cart_primary_category, enrich_sql.CART_PRIMARY_CATEGORY_SQL, False),
    "abandonment_risk_score": (jobs.abandonment_risk_score, enrich_sql.ABANDONMENT_RISK_SQL, False),
    "carts_with_user_profiles": (jobs.carts_with_user_profiles, enrich_sql.CARTS_WITH_USER_PROFILES_SQL, False),
    "latest_cart_versions": (jobs.latest_cart_versions, merge_sql.LATEST_VERSIONS_SQL, False),
    "upsert_counts": (jobs.upsert_counts, merge_sql.UPSERT_COUNTS_SQL, False),
    "clean_cart_table": (jobs.clean_cart_table, clean_sql.CLEANED_CARTS_SQL, False),
    "classify_abandonment_reasons": (jobs.classify_abandonment_reasons, clean_sql.REASON_CLASSIFICATION_SQL, False),
    "map_category_groups": (jobs.map_category_groups, clean_sql.CATEGORY_GROUP_MAPPING_SQL, False),
    "staging_rejects": (jobs.staging_rejects, merge_sql.STAGING_REJECTS_SQL, False),
    "upsert_change_audit": (jobs.upsert_change_audit, merge_sql.UPSERT_CHANGE_AUDIT_SQL, False),
    "guarded_upsert_main_carts": (jobs.guarded_upsert_main_carts, merge_sql.GUARDED_UPSERTED_MAIN_SQL, False),
    "incremental_daily_refresh": (jobs.daily_summary_after_upsert, jobs_sql.INCREMENTAL_DAILY_SUMMARY_SQL, False),
    "incremental_summary_refresh": (jobs.summaries_after_upsert, jobs_sql.SUMMARIES_AFTER_UPSERT_SQL, False),
    "time_to_next_purchase": (jobs.time_to_next_purchase, timelines_sql.TIME_TO_NEXT_PURCHASE_SQL, False),
    "shared_accounts": (jobs.shared_accounts, timelines_sql.SHARED_ACCOUNTS_SQL, False),
    "conversion_cube": (jobs.conversion_cube, reports_sql.CONVERSION_CUBE_SQL, False),
    "cart_id_collisions": (jobs.cart_id_collisions, merge_sql.CART_ID_COLLISIONS_SQL, False),
    "daily_summary": (jobs.daily_summary, reports_sql.DAILY_SUMMARY_SQL, False),
    "category_performance": (jobs.category_performance, reports_sql.CATEGORY_PERFORMANCE_SQL, False),
    "abandonment_analysis": (jobs.abandonment_analysis, reports_sql.ABANDONMENT_ANALYSIS_SQL, False),
    "executive_summary": (jobs.executive_summary, reports_sql.EXECUTIVE_SUMMARY_SQL, False),
    "daily_trend": (jobs.daily_trend, reports_sql.DAILY_TREND_SQL, True),
    "reason_breakdown": (jobs.reason_breakdown, reports_sql.REASON_BREAKDOWN_SQL, True),
    "device_performance": (jobs.device_performance, reports_sql.DEVICE_PERFORMANCE_SQL, True),
    "category_report": (jobs.category_report, reports_sql.CATEGORY_REPORT_SQL, True),
    "hourly_performance": (jobs.hourly_performance, reports_sql.HOURLY_PERFORMANCE_SQL, True),
    "demographics": (jobs.demographics, reports_sql.DEMOGRAPHICS_SQL, True),
    "cart_size_report": (jobs.cart_size_report, reports_sql.CART_SIZE_REPORT_SQL, True),
    "recovery_opportunities": (jobs.recovery_opportunities, reports_sql.RECOVERY_OPPORTUNITIES_SQL, True),
    "session_impact": (jobs.session_impact, reports_sql.SESSION_IMPACT_SQL, True),
    "batch_summary": (jobs.batch_summary, profile_sql.BATCH_SUMMARY_SQL, False),
    "abandonment_by_device": (jobs.abandonment_by_device, profile_sql.ABANDONMENT_BY_DEVICE_SQL, False),
    "revenue_by_cart_size": (jobs.revenue_by_cart_size, profile_sql.REVENUE_BY_CART_SIZE_SQL, True),
    "top_abandonment_reasons": (jobs.top_abandonment_reasons, profile_sql.TOP_ABANDONMENT_REASONS_SQL, True),
    "recent_runs": (jobs.recent_runs, profile_sql.RECENT_RUNS_SQL, True),
    "json_roundtrip_check": (jobs.json_roundtrip_check, jobs_sql.JSON_ROUNDTRIP_SQL, False),
    "daily_lost_revenue": (jobs.daily_lost_revenue, jobs_sql.DAILY_LOST_REVENUE_SQL, False),
    "weekday_hour_conversion": (jobs.weekday_hour_conversion, reports_sql.WEEKDAY_HOUR_CONVERSION_SQL, True),
    "customer_abandonment_profile": (jobs.customer_abandonment_profile,
                                     reports_sql.CUSTOMER_ABANDONMENT_PROFILE_SQL, False),
    "recovery_cart_targets": (jobs.recovery_cart_targets, reports_sql.RECOVERY_CART_TARGETS_SQL, True),
    "quality_score_distribution": (jobs.quality_score_distribution, reports_sql.QUALITY_SCORE_DISTRIBUTION_SQL, True),
    "daily_reason_trend": (jobs.daily_reason_trend, reports_sql.DAILY_REASON_TREND_SQL, True),
    "device_reason_matrix": (jobs.device_reason_matrix, reports_sql.DEVICE_REASON_MATRIX_SQL, True),
    "landed_batch_validation": (jobs.landed_batch_validation, profile_sql.LANDED_BATCH_VALIDATION_SQL, False),
    "event_rule_violations": (jobs.event_rule_violations, profile_sql.EVENT_RULE_VIOLATIONS_SQL, False),
    "product_lost_revenue": (jobs.product_lost_revenue, enrich_sql.PRODUCT_LOSSES_SQL, True),
    "cart_version_history": (jobs.cart_version_history, timelines_sql.CART_VERSION_HISTORY_SQL, False),
    "later_purchase_after_abandonment": (jobs.later_purchase_after_abandonment, timelines_sql.LATER_PURCHASES_SQL, False),
    "cart_recovery_uplift": (jobs.cart_recovery_uplift, timelines_sql.RECOVERY_UPLIFT_SQL, False),
    "enrich_and_merge_current_carts": (jobs.enrich_and_merge_current_carts, jobs_sql.ENRICH_AND_MERGE_SQL, False),
}


def _folders():
    root = os.environ["TEST_DATA_DIR"].rstrip("/")
    out = [f"{root}/sf0.01"]
    if os.path.isdir(f"{root}/odd"):
        out.append(f"{root}/odd")
    return out


@pytest.fixture(scope="module")
def connections():
    return {f: duck(f) for f in _folders()}


@pytest.mark.parametrize("folder", _folders(), ids=lambda f: os.path.basename(f))
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, connections, folder, name):
    job, sql, ordered = CASES[name]
    problems = compare(job(spark, folder), connections[folder], sql, ordered=ordered)
    assert not problems, problems
