"""Rejected staged rows and row expansion, checked against brute force on made-up rows."""

import datetime as dt
from collections import Counter

from pyspark.sql import types as T

from cartwheel.functions.rows import repeat_rows
from cartwheel.operators.merge import latest_per_cart, staging_rejects
from cartwheel.schemas import EVENT

T0 = dt.datetime(2025, 3, 1)


def _event(cart, user, minutes, hour, value="1.00"):
    from decimal import Decimal as D
    return (cart, user, 1, 1, D(value), 1, None, "X Y", None, None, "Mobile", minutes,
            None if hour is None else T0 + dt.timedelta(hours=hour), False, None, "Small", "tops", D(value), D("0"))


def _staged(spark):
    # Made-up staged rows: one hot cart with many exact repeats of its winner and of older versions.
    rows = []
    rows += [_event(1, 5, 3, 10) + ("f1",)] * 40
    rows += [_event(1, 5, 3, 10) + ("f0",)] * 7
    rows += [_event(1, 5, 9, 2) + ("f1",)] * 25
    rows += [_event(1, 6, 1, None) + ("f2",)] * 3
    rows += [_event(2, 5, 3, 1) + ("f1",)]
    rows += [_event(2, 5, 3, 1) + ("f1",)]
    rows += [_event(None, 5, 3, 1) + ("f1",)] * 4
    rows += [_event(3, None, None, None) + ("f3",)]
    schema = T.StructType(EVENT.fields + [T.StructField("source_file", T.StringType())])
    return spark.createDataFrame(rows, schema), rows


def _brute(rows):
    out = Counter()
    by_cart = {}
    for r in rows:
        if r[0] is None:
            out[r + ("NULL_KEY",)] += 1
        else:
            by_cart.setdefault(r[0], []).append(r)
    for cart, rs in by_cart.items():
        def key(r):
            ts = r[12]
            return (ts is not None, ts or dt.datetime.min, r[11] or 0, r[-1])
        best = max(rs, key=key)
        c = Counter(rs)
        c[best] -= 1
        for r, n in c.items():
            if n > 0:
                out[r + ("SUPERSEDED",)] += n
    return out


def test_rejects_match_brute_force_on_both_join_paths(spark):
    df, rows = _staged(spark)
    expected = _brute(rows)
    for options in (None, {"broadcast_bytes": 0, "hot_rows": 5}):
        got = Counter(tuple(r) for r in staging_rejects(df, options).collect())
        assert got == expected
        winners = latest_per_cart(df.drop("source_file")).count()
        assert sum(got.values()) + winners == len(rows)


def test_repeat_rows_spreads_large_counts(spark):
    df = spark.createDataFrame([("a", 3), ("b", 0), ("c", 25), ("d", -1)], "k string, n long")
    got = Counter(r["k"] for r in repeat_rows(df, "n", chunk_rows=4).collect())
    assert got == Counter({"a": 3, "c": 25})
