"""Merge properties on small made-up cart versions: key uniqueness and order independence of the guard."""

import datetime as dt
from decimal import Decimal as D

from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from cartwheel.operators.merge import guarded_upsert, latest_per_cart, upsert
from cartwheel.schemas import EVENT, EVENT_COLUMNS, MAIN

T0 = dt.datetime(2025, 3, 1)
NOW = dt.datetime(2025, 4, 1)


def _event(cart, hour, minutes, user):
    return (cart, user, 1, 1, D("5.00"), 1, None, None, None, None, None, minutes,
            None if hour is None else T0 + dt.timedelta(hours=hour), None, None, None, None, D("5.00"), D("0"))


versions = st.tuples(st.integers(1, 4), st.one_of(st.none(), st.integers(0, 3)), st.integers(0, 2),
                     st.one_of(st.none(), st.integers(1, 2)))


@settings(max_examples=8, deadline=None)
@given(st.lists(st.lists(versions, min_size=1, max_size=4), min_size=1, max_size=3), st.randoms())
def test_guarded_merge_is_order_independent(spark, batches, rnd):
    stored = spark.createDataFrame([_event(1, 2, 1, 1) + (T0, T0), _event(9, None, 0, None) + (T0, T0)], MAIN)
    frames = [spark.createDataFrame([_event(*v) for v in b], EVENT) for b in batches]
    everything = frames[0]
    for f in frames[1:]:
        everything = everything.unionByName(f)
    at_once = guarded_upsert(stored, latest_per_cart(everything), NOW)
    order = list(range(len(frames)))
    rnd.shuffle(order)
    current = stored
    for i in order:
        current = spark.createDataFrame(guarded_upsert(current, latest_per_cart(frames[i]), NOW).collect(), MAIN)
    a = sorted(tuple(r) for r in at_once.select(*EVENT_COLUMNS).collect())
    b = sorted(tuple(r) for r in current.select(*EVENT_COLUMNS).collect())
    assert a == b
    keys = [r[0] for r in current.select("cart_id").collect()]
    assert len(keys) == len(set(keys))


def test_unguarded_merge_lets_an_older_version_win(spark):
    stored = spark.createDataFrame([_event(1, 3, 1, 1) + (T0, T0)], MAIN)
    older = spark.createDataFrame([_event(1, 1, 2, 1)], EVENT)
    plain = upsert(stored, latest_per_cart(older), NOW).first()
    guarded = guarded_upsert(stored, latest_per_cart(older), NOW).first()
    assert plain["session_duration_minutes"] == 2 and plain["first_loaded_at"] == T0
    assert plain["last_updated_at"] == NOW
    assert guarded["session_duration_minutes"] == 1 and guarded["last_updated_at"] == T0
    assert upsert(stored, latest_per_cart(older.filter(F.lit(False))), NOW).first()["last_updated_at"] == T0
