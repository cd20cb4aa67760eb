"""A hand-worked case through staging, upsert, cleaning, summaries and reports.

The six staged rows below are made up for the test.
"""

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from cartwheel.operators import reports
from cartwheel.plans import hourly
from cartwheel.schemas import STAGING
from cartwheel.session import work_folder
from cartwheel.sources.store import TableStore

NOW = dt.datetime(2024, 1, 8)
SAT = dt.date(2024, 1, 6)


def _row(cart, user, name, age, tp, pc, value, device, minutes, hour, abandoned, reason, category):
    ts = None if hour is None else dt.datetime(2024, 1, 6, hour)
    value = D(value)
    size = "Small" if value < 100 else "Medium" if value < 300 else "Large" if value < 600 else "Extra Large"
    rev, pot = (D("0.00"), value) if abandoned else (value, D("0.00"))
    return (cart, user, tp, pc, value, pc, None, name, age, None, device, minutes, ts, abandoned, reason, size,
            category, rev, pot, dt.datetime(2024, 1, 7))


ROWS = [
    _row(1, 10, "Ada Lane", 24.5, 2, 3, "100.00", "Mobile", 5, 9, True, "High shipping cost", "laptops"),
    _row(1, 10, "Ada Lane", 24.5, 2, 3, "120.00", "Mobile", 12, 10, False, None, "laptops"),
    _row(2, 11, "Unknown", None, 1, 1, "50.01", "Desktop", None, 11, True, "Unexpected costs at checkout", "groceries"),
    _row(3, 10, "Ada Lane", 24.5, 4, 6, "600.00", "Tablet", 30, None, True, None, "unlisted"),
    _row(4, 12, "Bo Reed", 17.0, 1, 0, "0.00", None, 3, 12, True, "Just browsing", "Unknown"),
    _row(None, 13, "Cy Moss", 40.0, 1, 1, "10.00", "Mobile", 9, 13, False, None, "tops"),
]


@pytest.fixture(scope="module")
def store(spark):
    s = TableStore(spark, work_folder(spark, "golden"))
    hourly.ensure_tables(s, NOW)
    s.replace({"cart_events": spark.createDataFrame(ROWS, STAGING)})
    return s


@pytest.fixture(scope="module")
def counts(store):
    up = hourly.upsert_step(store, NOW)
    ref = hourly.refresh_step(store, NOW)
    return up, ref


def test_upsert_counts(counts):
    up, _ = counts
    assert (up["staging_rows"], up["main_rows_before"], up["main_rows_after"], up["inserted_or_updated_rows"]) == \
        (6, 0, 4, 4)


def test_refresh_counts(counts):
    _, ref = counts
    assert (ref["cleaned_rows"], ref["daily_summary_rows"], ref["category_rows"], ref["abandonment_rows"]) == \
        (4, 2, 3, 2)


def test_cleaned_rows(store, counts):
    rows = {r["cart_id"]: r for r in store.read("CartData_Cleaned").collect()}
    c1, c2, c3, c4 = rows[1], rows[2], rows[3], rows[4]
    assert (c1["user_age"], c1["is_registered_user"], c1["is_weekend"], c1["abandonment_category"],
            c1["category_group"], c1["has_valid_data"], c1["data_quality_score"]) == \
        (25, True, True, "Completed Cart", "Electronics", True, 100)
    assert (c2["user_name"], c2["abandonment_category"], c2["category_group"], c2["has_valid_data"],
            c2["data_quality_score"]) == ("Guest User", "Price/Cost Related", "Groceries", True, 60)
    assert (c3["transaction_date"], c3["transaction_hour"], c3["day_of_week"], c3["abandonment_category"],
            c3["category_group"], c3["has_valid_data"], c3["data_quality_score"]) == \
        (dt.date(2024, 1, 8), 0, "Monday", "Other", "Other", True, 100)
    assert (c4["device_type"], c4["abandonment_category"], c4["category_group"], c4["has_valid_data"],
            c4["data_quality_score"]) == ("Unknown", "Just Browsing", "Uncategorized", False, 40)


def test_daily_summary(store, counts):
    rows = {r["summary_date"]: r for r in store.read("Daily_Summary").collect()}
    sat, mon = rows[SAT], rows[dt.date(2024, 1, 8)]
    assert (sat["total_carts"], sat["abandonment_rate"], sat["total_revenue"], sat["total_potential_revenue"],
            sat["lost_revenue"], sat["avg_cart_value"], sat["avg_session_duration"], sat["avg_products_per_cart"]) == \
        (2, D("50.00"), D("120.00"), D("170.01"), D("50.01"), D("85.01"), D("12.00"), D("1.50"))
    assert (mon["total_carts"], mon["abandonment_rate"], mon["total_revenue"], mon["lost_revenue"],
            mon["avg_completed_cart_value"]) == (1, D("100.00"), D("0.00"), D("600.00"), None)


def test_abandonment_analysis(store, counts):
    rows = {r["abandonment_category"]: r["percentage_of_abandonments"]
            for r in store.read("Abandonment_Analysis").collect()}
    assert rows == {"Price/Cost Related": D("50.00"), "Other": D("50.00")}


def test_reports(store, counts):
    cleaned = store.read("CartData_Cleaned")
    r1 = reports.executive_summary(cleaned).first()
    assert (r1["Total_Carts"], r1["Conversion_Rate"], r1["Abandonment_Rate"], r1["Lost_Revenue"],
            r1["Total_Potential_Revenue"], r1["Revenue_Loss_Percentage"], r1["Avg_Cart_Value"],
            r1["Total_Unique_Users"]) == \
        (3, D("33.33"), D("66.67"), D("650.01"), D("770.01"), D("84.42"), D("256.670000"), 2)
    r3 = {r["abandonment_category"]: r["Percentage"] for r in reports.reason_breakdown(cleaned).collect()}
    assert r3 == {"Price/Cost Related": D("50.00"), "Just Browsing": D("50.00")}
    r9 = [(r["Abandoned_Carts"], r["Priority_Score"]) for r in reports.recovery_opportunities(cleaned).collect()]
    assert r9 == [(1, D("1.80")), (1, D("0.43"))]
    bands = {r["Session_Duration_Range"]: r["Total_Carts"] for r in reports.session_impact(cleaned).collect()}
    assert bands == {"6-15 mins": 1, "16-30 mins": 1, "30+ mins": 1}


def test_empty_executive_summary(store, counts):
    cleaned = store.read("CartData_Cleaned").filter(F.lit(False))
    r1 = reports.executive_summary(cleaned).first().asDict()
    assert r1.pop("Total_Carts") == 0 and r1.pop("Total_Unique_Users") == 0
    assert all(v is None for v in r1.values())


def test_run_log_rows(store, counts):
    log = store.read("pipeline_run_log").orderBy("run_id").collect()
    assert [r["status"] for r in log] == ["UPSERT_COMPLETED", "REFRESH_COMPLETED"]
    assert [r["run_id"] for r in log] == [1, 2]
    assert log[0]["cleaned_rows"] is None and log[1]["staging_rows"] is None
    assert all(r["run_time"] >= NOW for r in log)


def test_repeat_upsert_changes_only_update_time(store, counts):
    before = store.read("main_cart_events").drop("last_updated_at")
    later = NOW + dt.timedelta(hours=1)
    hourly.upsert_step(store, later)
    after = store.read("main_cart_events")
    assert {r["last_updated_at"] for r in after.select("last_updated_at").collect()} == {later}
    assert before.exceptAll(after.drop("last_updated_at")).count() == 0
    assert after.drop("last_updated_at").exceptAll(before).count() == 0


def test_run_log_stays_whole_when_its_folders_are_joined(store, counts, monkeypatch):
    monkeypatch.setattr(hourly, "MOST_LOG_FOLDERS", 2)
    before = [tuple(r) for r in store.read("pipeline_run_log").orderBy("run_id").collect()]
    for hour in (2, 3):
        hourly.upsert_step(store, NOW + dt.timedelta(hours=hour))
    log = store.read("pipeline_run_log").orderBy("run_id").collect()
    assert [tuple(r) for r in log][:len(before)] == before
    assert [r["run_id"] for r in log] == list(range(1, len(before) + 3))
    assert len(store.snapshot()["tables"]["pipeline_run_log"]["paths"]) <= 2
