"""Shifts of the abandonment rate, and followed-up carts beside similar ones."""

import datetime as dt
import math
from collections import defaultdict

import pytest

from oracle import scale_dirs
from cartwheel.operators.clean import clean_carts
from cartwheel.operators.matching import carts_to_match, group_balance, matched_carts
from cartwheel.operators.merge import RANK_FIELDS
from cartwheel.operators.shifts import abandonment_rate_shifts
from cartwheel.sources.landing import landed_batch_rows, typed_events
from cartwheel.sources.tables import read_table, written

NOW = dt.datetime(2025, 4, 1)


def steady(days, min_gain=4):
    """Splits a list of (date, carts, abandoned) one cut at a time."""
    def fit(part):
        n, a = sum(d[1] for d in part), sum(d[2] for d in part)
        return sum(k * math.log(k / n) for k in (a, n - a) if k)
    gains = [fit(days[:i]) + fit(days[i:]) - fit(days) for i in range(1, len(days))]
    if not gains or max(gains) < min_gain:
        return [(days[0][0], days[-1][0], sum(d[1] for d in days), sum(d[2] for d in days))]
    cut = next(i for i, g in enumerate(gains, 1) if g >= max(gains) - 1e-9)
    return steady(days[:cut]) + steady(days[cut:])


def test_shifts_equal_a_plain_search(spark, data_root):
    for folder in scale_dirs(data_root):
        cleaned = clean_carts(read_table(spark, folder, "main_cart_events"), NOW)
        series = defaultdict(lambda: defaultdict(lambda: [0, 0]))
        for r in cleaned.where("has_valid_data").select("device_type", "primary_category", "transaction_date", "abandoned").collect():
            for key in (("device", r[0]), ("category", r[1])):
                series[key][r[2]][0] += 1
                series[key][r[2]][1] += r[3]
        expected = {(*key, *part) for key, days in series.items() for part in steady([(d, *n) for d, n in sorted(days.items())])}
        assert {tuple(r)[:6] for r in abandonment_rate_shifts(cleaned).collect()} == expected


def test_a_planted_shift_is_found_and_a_steady_rate_stays_whole(spark):
    day = lambda d: dt.date(2025, 3, d)
    rows = [(day(d), "Mobile", "toys" if d < 11 else "tops", i < (5 if d < 11 else 15), True) for d in range(1, 21) for i in range(20)]
    cleaned = spark.createDataFrame(rows, "transaction_date date, device_type string, primary_category string, abandoned boolean, has_valid_data boolean")
    found = sorted(map(tuple, abandonment_rate_shifts(cleaned).collect()))
    assert [(r[1], r[2].day, r[3].day, float(r[6])) for r in found] == [("tops", 11, 20, 75.0), ("toys", 1, 10, 25.0), ("Mobile", 1, 10, 25.0), ("Mobile", 11, 20, 75.0)]
    assert abandonment_rate_shifts(cleaned.limit(0)).count() == 0


def rank(row):
    return tuple((row[c] is not None, row[c]) if row[c] is not None else (False,) for c in RANK_FIELDS)


@pytest.mark.parametrize("bin_size", [50_000, 2_000])
def test_matches_were_abandoned_as_long_and_the_groups_are_alike(spark, data_root, bin_size):
    for folder in scale_dirs(data_root):
        actions, landed, main = (read_table(spark, folder, n) for n in ("recovery_actions", "landed_cart_events", "main_cart_events"))
        carts = carts_to_match(actions, landed_batch_rows(landed), main)
        matched = written(matched_carts(carts, carts_per_bin=bin_size), "matched")
        versions = defaultdict(list)
        for r in typed_events(landed_batch_rows(landed)).unionByName(typed_events(main)).where("cart_id IS NOT NULL AND event_timestamp IS NOT NULL").collect():
            versions[r["cart_id"]].append(r)
        followed = {r[0] for r in actions.select("cart_id").collect()}
        rows = matched.collect()
        assert len(rows) == carts.where("followed = 1").count() == matched.select("cart_id", "action").distinct().count()
        assert sum(r["match"] is not None for r in rows) >= 0.95 * len(rows)
        for row in (r for r in rows if r["match"]):
            match = row["match"]
            until = match["left_at"] + row["wait"]
            assert match["cart_id"] not in followed
            known = max((v for v in versions[match["cart_id"]] if v["event_timestamp"] <= until), key=rank)
            later = [v for v in versions[match["cart_id"]] if v["event_timestamp"] > until]
            assert known["event_timestamp"] == match["left_at"] and known["abandoned"]
            assert match["recovered"] == (bool(later) and not max(later, key=rank)["abandoned"])
        balance = {r["matching"]: r.asDict() for r in group_balance(carts, matched).collect()}
        assert set(balance) == {"before", "after"}
        assert all(abs(d) <= 0.1 for name, d in balance["after"].items() if name != "matching"), balance


def test_carts_without_anyone_to_compare_have_no_match(spark, data_root):
    folder = f"{data_root}/sf0.01"
    actions, main = read_table(spark, folder, "recovery_actions"), read_table(spark, folder, "main_cart_events")
    chosen = main.join(actions, "cart_id", "left_semi")
    matched = matched_carts(carts_to_match(actions, chosen.limit(0), chosen))
    assert matched.count() > 0 and matched.where("match IS NOT NULL").count() == 0
    assert matched_carts(carts_to_match(actions.limit(0), main, main)).count() == 0
