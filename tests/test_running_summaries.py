"""Summaries kept current from the changed carts alone equal summaries built from all carts."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cartwheel.operators.clean import clean_carts
from cartwheel.operators.summaries import abandonment_analysis, category_performance
from cartwheel.plans.incremental import incremental_summary_refresh
from cartwheel.sources.landing import staged_from_landed, typed_events
from cartwheel.sources.store import TableStore
from cartwheel.sources.tables import read_table

NOW = dt.datetime(2025, 4, 1)


def rows(df):
    return sorted(map(tuple, df.drop("LoadDate").collect()), key=str)


@pytest.mark.parametrize("order", [[0, 1, 2], [2, 0, 1]])
def test_several_upserts_in_any_order_equal_a_full_rebuild(spark, sf001, tmp_path, order):
    store = TableStore(spark, str(tmp_path / "store"))
    store.adopt({"main_cart_events": f"{sf001}/main_cart_events.parquet"})
    staged = staged_from_landed(read_table(spark, sf001, "landed_cart_events"), NOW)
    for k, part in enumerate(order):
        # Two of the upserts carry the same time stamp.
        incremental_summary_refresh(store, staged.where(F.pmod(F.hash(*staged.columns), F.lit(3)) == part), NOW + dt.timedelta(hours=k // 2))
    cleaned = clean_carts(store.read("main_cart_events"), NOW)
    assert rows(store.read("Category_Performance")) == rows(category_performance(cleaned, NOW))
    assert rows(store.read("Abandonment_Analysis")) == rows(abandonment_analysis(cleaned, NOW))


def test_a_cart_that_changes_group_leaves_the_old_one(spark, tmp_path):
    def carts(*listed):
        made = spark.createDataFrame(listed, "cart_id long, primary_category string, abandoned boolean, revenue double, potential_revenue double, event_timestamp timestamp_ntz")
        money = made.withColumns({"cart_value": F.lit(10.0), "product_count": F.lit(1), "total_products": F.lit(1), "abandonment_reason": F.lit("price too high")})
        return typed_events(money).withColumns({"first_loaded_at": F.lit(NOW).cast("timestamp_ntz"), "last_updated_at": F.lit(NOW).cast("timestamp_ntz")})

    store = TableStore(spark, str(tmp_path / "store"))
    store.replace({"main_cart_events": carts((1, "laptops", True, 0.0, 10.0, NOW), (2, "groceries", True, 0.0, 10.0, NOW))})
    incremental_summary_refresh(store, carts((1, "groceries", False, 10.0, 0.0, NOW + dt.timedelta(days=1))), NOW + dt.timedelta(days=2))
    found = [(r["primary_category"], r["total_carts"], r["completed_carts"], float(r["lost_revenue"])) for r in store.read("Category_Performance").collect()]
    assert found == [("groceries", 2, 1, 10.0)]
    assert [r["total_abandoned_carts"] for r in store.read("Abandonment_Analysis").collect()] == [1]
