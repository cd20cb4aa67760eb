"""Products left together and shoppers by range of dates, against direct counts."""

import datetime as dt
import itertools
import random

from pyspark.sql import functions as F

from cartwheel.operators.baskets import products_left_together
from cartwheel.operators.reach import store_shopper_sketches, unique_shoppers_by_range
from cartwheel.sources.store import TableStore

NOW = dt.datetime(2025, 4, 1)


def test_sets_equal_a_direct_count(spark):
    pick = random.Random(2)
    carts = [(i, [{"id": pick.choice([1, 1, 2, 3, 4, 5, 6, 99]), "quantity": 1} for _ in range(pick.randrange(6))]) for i in range(400)]
    sessions = [(i, i % 4 != 0) for i in range(390)]
    got = products_left_together(
        spark.createDataFrame(carts, "id long, products array<struct<id: long, quantity: int>>").withColumn("userId", F.lit(1)),
        spark.createDataFrame([(i, "x", 2.0, 0.0, "toys") for i in range(1, 7)], "id long, title string, price double, discountPercentage double, category string"),
        spark.createDataFrame(sessions, "cart_id long, abandoned boolean"))
    left = dict(sessions)
    baskets = [b for i, lines in carts if left.get(i) for b in [{x["id"] for x in lines} - {99}] if b]
    share = lambda products: sum(b >= set(products) for b in baskets) / len(baskets)
    want = {}
    for products in (c for n in range(2, 7) for c in itertools.combinations(range(1, 7), n)):
        n = sum(b >= set(products) for b in baskets)
        if n >= 5:
            lift = share(products)
            for p in products:
                lift /= share([p])
            want[products] = (n, round(lift, 9))
    assert len(want) > 10
    assert {tuple(r["products"]): (r["carts"], round(r["lift"], 9)) for r in got.collect()} == want


def test_no_abandoned_carts_give_no_sets(spark):
    none = products_left_together(spark.createDataFrame([], "id long, userId long, products array<struct<id: long, quantity: int>>"),
                                  spark.createDataFrame([], "id long, title string, price double, discountPercentage double, category string"),
                                  spark.createDataFrame([], "cart_id long, abandoned boolean"))
    assert none.count() == 0


def test_ranges_follow_a_replaced_date(spark, tmp_path):
    def day(date, users):
        return spark.createDataFrame([(date, u, True) for u in users], "transaction_date date, user_id long, has_valid_data boolean")

    first, second, third = (dt.date(2025, 3, d) for d in (1, 2, 5))
    store = TableStore(spark, str(tmp_path / "store"))
    store_shopper_sketches(store, day(first, range(1000)).union(day(second, range(500, 2000))).union(day(third, [None])), NOW)
    estimate = lambda: {(r["from_date"], r["to_date"]): r["approx_users"] for r in unique_shoppers_by_range(store).collect()}
    near = lambda found, exact: abs(found - exact) <= 0.05 * exact
    before = estimate()
    assert len(before) == 6 and near(before[first, second], 2000) and near(before[first, third], 2000) and before[third, third] == 0
    store_shopper_sketches(store, day(second, range(100)), NOW + dt.timedelta(hours=1))
    after = estimate()
    assert len(after) == 6 and near(after[first, third], 1000) and near(after[second, second], 100) and after[first, first] == before[first, first]
