"""Physical plans: no row-at-a-time Python, no cartesian products, pruned scans, sized broadcasts."""

import datetime as dt

import pytest

from cartwheel.functions.joins import lookup_join
from cartwheel.operators import reports
from cartwheel.operators.clean import clean_carts
from cartwheel.plans import jobs
from cartwheel.sources.tables import read_table

NOW = dt.datetime(2025, 4, 1)
BAD = ("BatchEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin", "ArrowEvalPython")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


REPORTS = [reports.executive_summary, reports.daily_trend, reports.reason_breakdown, reports.device_performance,
           reports.category_report, reports.hourly_performance, reports.demographics, reports.cart_size_report,
           reports.recovery_opportunities, reports.session_impact, reports.weekday_hour_conversion,
           reports.customer_abandonment_profile, reports.recovery_cart_targets, reports.daily_reason_trend,
           reports.device_reason_matrix]


@pytest.mark.parametrize("build", REPORTS, ids=lambda b: b.__name__)
def test_reports_stay_in_the_jvm_and_prune_columns(spark, sf001, build):
    df = build(clean_carts(read_table(spark, sf001, "main_cart_events"), NOW))
    text = plan(df)
    assert not any(b in text for b in BAD), text
    scan = [line for line in text.splitlines() if "FileScan parquet" in line or "Scan parquet" in line]
    assert scan and all("last_updated_at" not in line for line in scan)


@pytest.mark.parametrize("job", [jobs.enriched_events, jobs.latest_cart_versions, jobs.upsert_counts,
                                 jobs.cart_id_collisions, jobs.landed_batch_validation, jobs.event_rule_violations])
def test_jobs_have_no_cartesian_products(spark, sf001, job):
    text = plan(job(spark, sf001))
    assert not any(b in text for b in BAD), text


def test_latest_versions_limit_before_shuffle(spark, sf001):
    text = plan(jobs.latest_cart_versions(spark, sf001))
    assert "WindowGroupLimit" in text


def test_salted_lookup_matches_broadcast(spark):
    facts = spark.createDataFrame([(i, 7 if i % 3 else i % 5) for i in range(300)], "fid long, k long")
    dim = spark.createDataFrame([(k, f"v{k}") for k in range(10)], "dk long, v string")
    fast = lookup_join(facts, dim, "k", "dk").select("fid", "v")
    salted = lookup_join(facts, dim, "k", "dk", broadcast_bytes=0, hot_rows=50).select("fid", "v")
    assert sorted(fast.collect()) == sorted(salted.collect())
    assert salted.count() == 300
    assert "__salt" in plan(lookup_join(facts, dim, "k", "dk", broadcast_bytes=0, hot_rows=50))


def test_second_upsert_reads_main_bucketed_without_shuffling_it(spark, sf001):
    from cartwheel.operators.merge import latest_per_cart, upsert
    from cartwheel.plans import hourly
    from cartwheel.session import work_folder
    from cartwheel.sources.landing import staged_from_landed
    from cartwheel.sources.store import TableStore

    store = TableStore(spark, work_folder(spark, "bucket-plan"))
    store.adopt({"main_cart_events": f"{sf001}/main_cart_events.parquet",
                 "pipeline_run_log": f"{sf001}/etl_run_log.parquet"})
    staged = staged_from_landed(read_table(spark, sf001, "landed_cart_events"), NOW)
    hourly.upsert_step(store, NOW, staging=staged)
    main = store.read("main_cart_events")
    text = plan(upsert(main, latest_per_cart(staged), NOW))
    scans = [line for line in text.splitlines() if "main_cart_events" in line or "cartwheel_" in line]
    assert any("Bucketed: true" in line for line in scans), text
    assert text.count("Exchange hashpartitioning") == 1, text


def test_records_are_shuffled_before_they_are_compared(spark, sf001):
    assert "REPARTITION_BY_COL" in plan(jobs.landed_batch_validation(spark, sf001))
