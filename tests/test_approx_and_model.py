"""Sketch-based measures against exact answers, and the abandonment model's ranking quality."""

import math

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from cartwheel.operators.clean_sql import CLEANED_CARTS_SQL
from cartwheel.operators.propensity import features, propensity_pipeline, score
from cartwheel.operators.summaries import valid_rows
from cartwheel.plans import jobs
from oracle import duck


def test_approx_daily_users_within_five_percent(spark, sf001):
    got = {r["summary_date"]: r["approx_users"] for r in jobs.approx_daily_unique_users(spark, sf001).collect()}
    exact = dict(duck(sf001).execute(
        f"SELECT transaction_date, COUNT(DISTINCT user_id) FROM ({CLEANED_CARTS_SQL}) "
        "WHERE has_valid_data GROUP BY 1").fetchall())
    assert set(got) == set(exact)
    for day, n in exact.items():
        assert abs(got[day] - n) <= 0.05 * n


def test_percentiles_within_rank_tolerance(spark, sf001):
    got = {r["category_group"]: r for r in jobs.cart_value_percentiles(spark, sf001).collect()}
    rows = duck(sf001).execute(
        f"SELECT category_group, cart_value FROM ({CLEANED_CARTS_SQL}) "
        "WHERE has_valid_data AND cart_value IS NOT NULL").fetchall()
    groups: dict[str, list] = {}
    for g, v in rows:
        groups.setdefault(g, []).append(v)
    assert set(got) == set(groups)
    for g, values in groups.items():
        values.sort()
        n = len(values)
        assert got[g]["carts"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90")):
            lo = min(max(math.ceil((q - 0.01) * n), 1), n)
            hi = min(max(math.ceil((q + 0.01) * n), 1), n)
            assert values[lo - 1] <= got[g][col] <= values[hi - 1]
            assert got[g][col] in values


def test_propensity_ranks_abandoned_carts_first(spark, sf001):
    scores = jobs.abandonment_propensity_scores(spark, sf001)
    labels = jobs._cleaned(spark, sf001, jobs.AS_OF).filter("has_valid_data").select(
        "cart_id", F.col("abandoned").cast("double").alias("label"))
    joined = scores.join(labels, "cart_id")
    assert joined.count() == labels.count() == scores.count()
    assert joined.filter((F.col("abandon_probability") < 0) | (F.col("abandon_probability") > 1)).count() == 0
    auc = BinaryClassificationEvaluator(rawPredictionCol="abandon_probability", labelCol="label").evaluate(joined)
    assert auc >= 0.80


def test_propensity_ranks_carts_that_it_was_not_fitted_on(spark, sf001):
    data = features(valid_rows(jobs._cleaned(spark, sf001, jobs.AS_OF)))
    without_minutes = data.withColumns({"minutes_band": F.lit("none"), "minutes_d": F.lit(0.0), "minutes_missing": F.lit(0.0)})
    held_out = F.crc32(F.col("cart_id").cast("string")) % 4 == 0
    quality = BinaryClassificationEvaluator(rawPredictionCol="abandon_probability", labelCol="label")
    found = []
    for rows in (data, without_minutes):
        scores = score(propensity_pipeline().fit(rows.where(~held_out)), rows.where(held_out))
        found.append(quality.evaluate(scores.join(data.select("cart_id", "label"), "cart_id")))
    assert found[0] >= 0.80
    assert found[1] >= 0.55  # session length aside, little tells the carts apart
