"""Shared accounts and the time until the next purchase, on carts worked out by hand."""

import datetime as dt

from cartwheel.operators.timelines import shared_accounts, time_to_next_purchase


def at(day, hour=0, minute=0):
    return dt.datetime(2025, 3, day, hour, minute)


def test_sessions_that_only_touch_do_not_overlap(spark):
    carts = [(1, 7, at(1, 10), 60), (2, 7, at(1, 11), 60),  # one ends as the other starts
             (3, 8, at(1, 12, 30), 180), (4, 8, at(1, 11), 30), (5, 8, at(1, 10, 45), 30), (6, 8, at(2), 5),  # three at 10:30
             (7, 9, at(1, 10), 10), (8, 9, at(1, 10), 10),  # twice the same
             (9, 9, at(1, 10), 0), (10, None, at(1), 5), (11, 5, None, 5), (12, 5, at(1), None)]
    main = spark.createDataFrame(carts, "cart_id long, user_id long, event_timestamp timestamp_ntz, session_duration_minutes int")
    assert sorted(map(tuple, shared_accounts(main).collect())) == [(7, 2, 0, 1, at(1, 9)), (8, 4, 3, 3, at(1, 10, 30)), (9, 2, 2, 2, at(1, 9, 50))]
    assert shared_accounts(main.limit(0)).count() == 0


def test_shoppers_who_have_not_returned_leave_the_count(spark):
    # Left on day 1: back after 2 days, after 5 days, and two still away when the data end, after 3 and 9 days.
    carts = [(1, 1, True, at(1)), (2, 1, False, at(3, 23)), (3, 2, True, at(1)), (4, 2, False, at(6)), (5, 3, True, at(7)), (6, 4, True, at(1)), (7, 9, False, at(10))]
    cleaned = spark.createDataFrame([(c, u, a, "Price" if a else "Completed Cart", t, 1.0, 1.0, True) for c, u, a, t in carts],
                                    "cart_id long, user_id long, abandoned boolean, abandonment_category string, event_timestamp timestamp_ntz, potential_revenue double, revenue double, has_valid_data boolean")
    found = [(r["days"], r["at_risk"], r["returned"], round(r["share_away"], 6)) for r in time_to_next_purchase(cleaned).orderBy("days").collect()]
    assert found == [(2, 4, 1, 0.75), (5, 2, 1, 0.375)]
