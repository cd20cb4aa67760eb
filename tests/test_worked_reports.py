"""Reports, batch figures and audits on five carts whose results are worked out by hand. The carts are made up for the test."""

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from cartwheel.functions.rules import category_group
from cartwheel.operators import checks, merge, reports
from cartwheel.operators.clean import clean_carts
from cartwheel.plans.incremental import incremental_daily_refresh
from cartwheel.schemas import EVENT, MAIN, STAGING
from cartwheel.session import work_folder
from cartwheel.sources.store import TableStore

LOADED, NOW = dt.datetime(2025, 3, 4), dt.datetime(2025, 3, 5)
SATURDAY, MONDAY = dt.date(2025, 3, 1), dt.date(2025, 3, 3)


def cart(cart_id, user_id, name, age, gender, device, minutes, when, reason, size, category, value, lines, units, price, abandoned):
    value = D(value)
    lost = value if abandoned else D(0)
    return (cart_id, user_id, lines, 3, value, units, D(price), name, age, gender, device, minutes, when, abandoned, reason,
            size, category, value - lost, lost)


PRICEY = cart(1, 10, "Ada Lane", 24.0, "female", "Mobile", 4, dt.datetime(2025, 3, 1, 9), "Price too high", "Small", "laptops", "50.00", 1, 1, "50.00", True)
BOUGHT = cart(2, 10, "Ada Lane", 24.0, "female", "Mobile", 20, dt.datetime(2025, 3, 1, 9, 30), None, "Medium", "laptops", "200.00", 2, 4, "50.00", False)
GUEST = cart(3, 11, "Unknown", None, None, "Desktop", 10, dt.datetime(2025, 3, 3, 14), "Just browsing", "Huge", "tops", "100.01", 2, 2, "50.01", True)
TOYS = cart(4, 12, "Bo Reed", 45.0, "male", "Desktop", None, dt.datetime(2025, 3, 3, 14, 10), None, "Large", "toys", "300.00", 3, 3, "100.00", False)
EMPTY = cart(5, 12, "Bo Reed", 45.0, "male", "Mobile", 8, dt.datetime(2025, 3, 3, 15), "Security doubts", "Small", "groceries", "0.00", 1, 0, "0.00", True)
CARTS = [PRICEY, BOUGHT, GUEST, TOYS, EMPTY]


def money(*values):
    return tuple(D(v) if isinstance(v, str) and v[0].isdigit() else v for v in values)


EXPECTED = {
    reports.daily_trend: [
        money(SATURDAY, 2, 1, 1, "50.00", "200.00", "50.00", "125", "12"),
        money(MONDAY, 2, 1, 1, "50.00", "300.00", "100.01", "200.005", "10")],
    reports.device_performance: [
        money("Desktop", 2, 1, 1, "50", "50", "300.00", "100.01", "200.005", "10"),
        money("Mobile", 2, 1, 1, "50", "50", "200.00", "50.00", "125", "12")],
    reports.category_report: [
        money("Electronics", "laptops", 2, 1, "50", "200.00", "50.00", "125", "50", "200"),
        money("Fashion & Beauty", "tops", 1, 0, "100", "0", "100.01", "100.01", "50.01", None)],
    reports.hourly_performance: [
        money(9, 2, 1, 1, "50", "200.00", "12"),
        money(14, 2, 1, 1, "50", "300.00", "10")],
    reports.demographics: [
        ("18-24", "female", 2, 1, D(50), D(200), D(125)),
        ("45+", "male", 1, 1, D(0), D(300), D(300)),
        ("Unknown", "Unknown", 1, 0, D(100), D(0), D("100.01"))],
    reports.cart_size_report: [  # a size that is not one of the four comes first
        money("Huge", 1, 0, 1, "100", "0", "100.01", "100.01", "100.01", "100.01"),
        money("Small", 1, 0, 1, "100", "0", "50.00", "50", "50.00", "50.00"),
        money("Medium", 1, 1, 0, "0", "200.00", "0", "200", "200.00", "200.00"),
        money("Large", 1, 1, 0, "0", "300.00", "0", "300", "300.00", "300.00")],
    reports.weekday_hour_conversion: [
        money("Monday", 14, False, 2, 1, "50", "300.00", "100.01"),
        money("Saturday", 9, True, 2, 1, "50", "200.00", "50.00")],
    reports.customer_abandonment_profile: [
        money(10, 2, 1, 1, "200.00", "50.00", SATURDAY, SATURDAY),
        money(11, 1, 0, 1, "0", "100.01", MONDAY, MONDAY),
        money(12, 1, 1, 0, "300.00", "0", MONDAY, MONDAY)],
    reports.recovery_cart_targets: [
        money(1, 10, "Price/Cost Related", "Offer discount coupons or free shipping", "50.00", "0.45")],
    reports.quality_score_distribution: [
        money(100, True, 3, "60"), money(60, True, 1, "20"), money(60, False, 1, "20")],
    reports.daily_reason_trend: [
        money(SATURDAY, "Price/Cost Related", 1, "50.00", "4"),
        money(MONDAY, "Just Browsing", 1, "100.01", "10")],
    reports.device_reason_matrix: [
        money("Desktop", "Just Browsing", 1, "100", "100.01", "100.01"),
        money("Mobile", "Price/Cost Related", 1, "100", "50.00", "50")],
}


def stored(spark, rows):
    return spark.createDataFrame([(*r, LOADED, LOADED) for r in rows], MAIN)


@pytest.mark.parametrize("report", EXPECTED, ids=lambda r: r.__name__)
def test_report(spark, report):
    found = [tuple(r) for r in report(clean_carts(stored(spark, CARTS), NOW)).collect()]
    if report is reports.customer_abandonment_profile:  # the only one without an order
        found.sort()
    assert found == EXPECTED[report]


def test_rule_violations(spark):
    found = {r[0]: tuple(r)[1:] for r in checks.event_rule_violations(spark.createDataFrame(CARTS, EVENT)).collect()}
    # The guest's cart is not "Huge" but Medium; the bought cart has four units although its total says three.
    assert found == {"revenue_split": (5, 0), "size_band": (5, 1), "reason_without_abandon": (5, 0), "units_over_total": (5, 1)}


def test_landed_files(spark):
    batch, stray, impossible = "landing/a/enriched_carts_20250303_150000.json", "landing/a/data.json", "landing/a/enriched_carts_20251399_256199.json"
    no_key = (None, *GUEST[1:12], None, *GUEST[13:])
    landed = spark.createDataFrame([(*r, f) for r, f in ((GUEST, batch), (GUEST, batch), (EMPTY, batch), (PRICEY, batch), (no_key, stray), (TOYS, impossible))],
                                   StructType([*EVENT.fields, StructField("source_file", StringType())]))
    found = {r["source_file"]: tuple(r)[1:] for r in checks.landed_batch_validation(landed).collect()}
    assert found == {
        batch: (True, dt.datetime(2025, 3, 3, 15), 4, 0, 1, 0, 1, dt.datetime(2025, 3, 1, 9), dt.datetime(2025, 3, 3, 15)),
        stray: (False, None, 1, 1, 0, 1, 0, None, None),
        impossible: (True, None, 1, 0, 0, 0, 0, dt.datetime(2025, 3, 3, 14, 10), dt.datetime(2025, 3, 3, 14, 10))}


def test_audit_of_an_upsert(spark):
    older = (*BOUGHT[:12], dt.datetime(2025, 2, 1), *BOUGHT[13:])
    winners = spark.createDataFrame([PRICEY, older, TOYS], EVENT)
    found = sorted(map(tuple, merge.change_audit(stored(spark, [PRICEY, BOUGHT, GUEST]), winners).collect()))
    assert found == [(1, "UPDATE", False, False), (2, "UPDATE", True, True), (4, "INSERT", True, False)]


def test_cart_ids_of_two_shoppers(spark):
    other = (1, 99, *PRICEY[2:])
    staged = spark.createDataFrame([other, BOUGHT], EVENT)
    assert list(map(tuple, merge.cart_id_collisions(staged, stored(spark, [PRICEY, BOUGHT])).collect())) == [(1, 2, 2)]


def test_daily_summary_follows_carts_to_another_date(spark):
    store = TableStore(spark, work_folder(spark, "moved-carts"))
    store.replace({"main_cart_events": stored(spark, CARTS)})
    moved = [(*r[:12], dt.datetime(2025, 3, 2, 8), *r[13:], None) for r in (PRICEY, BOUGHT)]
    daily = incremental_daily_refresh(store, spark.createDataFrame(moved, STAGING), NOW)
    found = sorted(map(tuple, daily.select("summary_date", "total_carts", "total_revenue", "lost_revenue").collect()))
    assert found == [money(dt.date(2025, 3, 2), 2, "200.00", "50.00"), money(MONDAY, 2, "300.00", "100.01")]


def test_category_groups(spark):
    groups = {
        "Electronics": "smartphones laptops tablets mobile-accessories",
        "Fashion & Beauty": "mens-shirts mens-shoes mens-watches womens-bags womens-dresses womens-jewellery womens-shoes womens-watches "
                            "tops sunglasses beauty fragrances skin-care",
        "Groceries": "groceries",
        "Home & Kitchen": "kitchen-accessories home-decoration furniture",
        "Automotive": "vehicle motorcycle",
        "Other": "toys garden-tools",
        "Uncategorized": "Unknown",
    }
    expected = {slug: group for group, slugs in groups.items() for slug in slugs.split()}
    rows = spark.createDataFrame([(s,) for s in expected], "slug string").select("slug", category_group(F.col("slug")))
    assert dict(map(tuple, rows.collect())) == expected
