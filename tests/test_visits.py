"""Shoppers' visits, from batch files made up for the test."""

import json
import re

import pytest

from cartwheel.sources.store import TableStore
from cartwheel.streaming.visits import joined_visits, single_events, visit_stream

# Shopper, cart, time, abandoned, revenue, lost revenue.
FILES = {
    "a": [(1, 10, "2025-03-01T23:40:00", True, 0.0, 5.0), (1, 11, "2025-03-02T00:30:00", False, 8.0, 0.0), (2, 20, "2025-03-01T10:00:00", True, None, None)],
    # Joins both visits of shopper 1: half an hour exactly is no gap. Shopper 2 comes a second too late.
    "b": [(1, 10, "2025-03-02T00:05:00", False, 6.0, 0.0), (2, 20, "2025-03-01T10:30:01", True, 0.0, 3.0), (None, 9, "2025-03-01T00:00:00", True, 1.0, 1.0)],
    "c": [(1, 10, "2025-03-01T23:40:00", True, 0.0, 5.0), (1, 12, "2025-03-04T00:00:00", True, 0.0, 1.5), (3, None, "2025-03-01T00:00:00", True, 1.0, 1.0), (3, 30, None, True, 1.0, 1.0)],
}
VISITS = {
    (1, "2025-03-01 23:40:00", "2025-03-02 00:30:00", 2, 0, 14.0, 0.0), (1, "2025-03-04 00:00:00", "2025-03-04 00:00:00", 1, 1, 0.0, 1.5),
    (2, "2025-03-01 10:00:00", "2025-03-01 10:00:00", 1, 1, 0.0, 0.0), (2, "2025-03-01 10:30:01", "2025-03-01 10:30:01", 1, 1, 0.0, 3.0),
}


def listed(store):
    rows = [(r[0], str(r[1]), str(r[2]), r[3], r[4], float(r[5]), float(r[6]))
            for r in store.read("shopper_visits").select("user_id", "visit_start", "visit_end", "carts", "abandoned_carts", "revenue", "lost_revenue").collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


@pytest.mark.parametrize("order", ["abc", "cab", "bca"])
def test_any_file_order_and_restarts_give_the_same_visits(spark, tmp_path, order):
    store, landing = TableStore(spark, str(tmp_path / "store")), tmp_path / "landing"
    landing.mkdir()
    for name in order:  # each call stops and starts the stream again
        fields = ("user_id", "cart_id", "event_timestamp", "abandoned", "revenue", "potential_revenue")
        (landing / f"enriched_carts_{name}.json").write_text(json.dumps([dict(zip(fields, row)) for row in FILES[name]]))
        visit_stream(spark, str(landing), store, str(tmp_path / "checkpoint"))
    assert listed(store) == VISITS
    # A new checkpoint reads all files again.
    visit_stream(spark, str(landing), store, str(tmp_path / "other-checkpoint"), max_files_per_trigger=1)
    assert listed(store) == VISITS


def test_versions_are_shuffled_once(spark, tmp_path):
    spark.range(3).selectExpr("id AS user_id", "id AS cart_id", "TIMESTAMP_NTZ'2025-03-01' AS event_timestamp").write.parquet(str(tmp_path / "events"))
    kept = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = joined_visits(single_events(spark.read.parquet(str(tmp_path / "events"))))._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", kept)
    # Joined by shopper and cart, they are where they are grouped.
    assert not re.search(r"hashpartitioning\(user_id#\d+L, \w*start#\d+, cart_id", plan), plan
