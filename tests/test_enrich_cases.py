"""Enrichment edge cases on small made-up carts."""

import datetime as dt
from decimal import Decimal as D

from cartwheel.operators import enrich
from cartwheel.schemas import CARTS, PRODUCTS, USERS

NOW = dt.datetime(2025, 4, 1, 8, 30, 15, 999)


def test_edge_carts(spark):
    # Made-up catalog, shoppers and carts covering empty, unmatched, tied and NULL cases.
    products = spark.createDataFrame([
        (1, "a", 10.0, 10.0, "laptops"), (2, "b", None, 5.0, "tops"), (3, "c", 33.33, None, None),
        (4, "d", 99.99, 0.0, "beauty")], PRODUCTS)
    users = spark.createDataFrame([(1, "", "Lee", 30.0, "male"), (2, "Bo", None, None, None)], USERS)
    carts = spark.createDataFrame([
        (10, 1, [(1, 2), (2, None), (99, 4)], 3, 6),
        (11, 2, [], 0, 0),
        (12, None, None, 0, 0),
        (13, 5, [(3, 1), (1, 1)], 2, 2),
        (14, 1, [(4, 1), (4, 1), (1, 1)], 3, 3),
    ], CARTS)
    sessions = spark.createDataFrame([(10, "Mobile", 4, True, "Too pricey", None),
                                      (13, "Desktop", 20, False, "ignored", dt.datetime(2025, 3, 3))],
                                     "cart_id long, device_type string, session_duration_minutes int, "
                                     "abandoned boolean, abandonment_reason string, event_timestamp timestamp_ntz")
    ev = {r["cart_id"]: r for r in enrich.enrich_carts(carts, products, users, sessions, NOW).collect()}
    assert len(ev) == 5
    c10 = ev[10]
    assert (c10["cart_value"], c10["product_count"], c10["avg_product_price"]) == (D("18.00"), 2, D("9.00"))
    assert (c10["user_name"], c10["revenue"], c10["potential_revenue"], c10["abandonment_reason"]) == \
        (" Lee", D("0.00"), D("18.00"), "Too pricey")
    assert c10["event_timestamp"] == dt.datetime(2025, 4, 1, 8, 30, 15)
    c11, c12 = ev[11], ev[12]
    assert (c11["cart_value"], c11["cart_size_category"], c11["primary_category"], c11["user_name"]) == \
        (D("0.00"), "Small", "Unknown", "Bo")
    assert (c12["user_name"], c12["user_age"], c12["product_count"]) == ("Unknown", None, 0)
    c13 = ev[13]
    assert c13["primary_category"] == "Unknown" and c13["abandonment_reason"] is None
    assert c13["cart_value"] == D("42.33") and c13["revenue"] == D("42.33")
    assert ev[14]["primary_category"] == "beauty"
    assert (ev[14]["cart_value"], ev[14]["cart_size_category"]) == (D("208.98"), "Medium")


def test_line_totals_flag_disagreement(spark):
    carts = spark.createDataFrame([(1, 1, [(5, 2), (6, None)], 2, 2), (2, 1, None, 0, 0), (3, 1, [(5, 1)], 2, 1)],
                                  CARTS)
    got = {r["cart_id"]: tuple(r)[1:] for r in enrich.cart_line_totals(carts).collect()}
    assert got == {1: (2, 2, True), 2: (0, 0, True), 3: (1, 1, False)}
