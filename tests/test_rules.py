"""Band boundaries, keyword rules and exact measures."""

from decimal import Decimal as D
from fractions import Fraction

from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartwheel.functions import measures, rules


def _one(spark, rows, schema, expr):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr).collect()]


def test_cart_size_boundaries(spark):
    totals = ["99.99", "99.996", "100", "299.99", "300", "599.99", "600"]
    got = _one(spark, [(D(t),) for t in totals], "t decimal(38,6)", rules.cart_size(F.col("t")))
    assert got == ["Small", "Small", "Medium", "Medium", "Large", "Large", "Extra Large"]


def test_risk_boundaries(spark):
    rows = [(D("500"), 5, "Desktop"), (D("500.01"), 5, "Desktop"), (D("10"), 6, "Tablet"),
            (D("10"), 1, "mobile "), (D("900"), 9, "MOBILE"), (D("10"), 1, None)]
    got = _one(spark, rows, "t decimal(38,6), n int, d string",
               rules.abandonment_risk(F.col("t"), F.col("n"), F.col("d")))
    assert got == [D("0.30"), D("0.50"), D("0.45"), D("0.45"), D("0.80"), D("0.30")]


def test_age_groups_and_cleaned_age(spark):
    from cartwheel.operators.clean import normalized_age
    ages = [None, 17.0, 24.4, 24.5, 34.0, 35.0, 44.0, 45.0, 1e12]
    cleaned = _one(spark, [(a,) for a in ages], "a double", normalized_age(F.col("a")))
    assert cleaned == [None, 17, 24, 25, 34, 35, 44, 45, None]
    groups = _one(spark, [(a,) for a in cleaned], "a int", rules.age_group(F.col("a")))
    assert groups == ["Unknown", "18-24", "18-24", "25-34", "25-34", "35-44", "35-44", "45+", "Unknown"]


def test_session_bands(spark):
    minutes = [None, 0, 5, 6, 15, 16, 30, 31]
    got = _one(spark, [(m,) for m in minutes], "m int", rules.session_band(F.col("m")))
    assert got == ["30+ mins", "0-5 mins", "0-5 mins", "6-15 mins", "6-15 mins", "16-30 mins", "16-30 mins",
                   "30+ mins"]


def test_reason_rules(spark):
    rows = [(False, "High shipping cost"), (None, "price"), (True, "PRICE too high"), (True, "costume"),
            (True, "Coût de livraison"), (True, "Checkout too complicated"), (True, "Just browsing"),
            (True, "Wanted to compare options"), (True, "Payment security concerns"),
            (True, "Required to create account"), (True, None), (True, ""), (True, "Changed my mind")]
    got = _one(spark, rows, "a boolean, r string", rules.abandonment_category(F.col("a"), F.col("r")))
    assert got == ["Completed Cart", "Completed Cart", "Price/Cost Related", "Price/Cost Related", "Other",
                   "Checkout Issues", "Just Browsing", "Comparison Shopping", "Security/Payment Concerns",
                   "Account Issues", "Other", "Other", "Other"]


def test_category_groups(spark):
    cats = ["laptops", "Laptops", " groceries ", "groceries  ", "Unknown", "unknown ", None, "garden-tools", "tops"]
    got = _one(spark, [(c,) for c in cats], "c string", rules.category_group(F.col("c")))
    assert got == ["Electronics", "Electronics", "Other", "Groceries", "Uncategorized", "Uncategorized",
                   "Uncategorized", "Other", "Fashion & Beauty"]


def _half_up(fr: Fraction, scale: int) -> D:
    q = fr * 10 ** scale
    n = (abs(q.numerator) * 2 + q.denominator) // (2 * q.denominator)
    return D(n if q >= 0 else -n).scaleb(-scale)


@settings(max_examples=25, deadline=None)
@given(st.lists(st.one_of(st.none(), st.integers(min_value=-10 ** 9, max_value=10 ** 9)), min_size=0, max_size=12))
def test_exact_mean_matches_fractions(spark, cents):
    rows = [(None if c is None else D(c).scaleb(-2),) for c in cents]
    df = spark.createDataFrame(rows, T.StructType([T.StructField("v", T.DecimalType(18, 2))]))
    got = df.agg(measures.exact_mean(F.col("v"), 2, 2, 18).alias("m2"),
                 measures.exact_mean(F.col("v"), 2, 6, 22).alias("m6")).first()
    values = [c for c in cents if c is not None]
    if not values:
        assert got["m2"] is None and got["m6"] is None
        return
    mean = Fraction(sum(values), 100 * len(values))
    assert got["m2"] == _half_up(mean, 2)
    assert got["m6"] == _half_up(mean, 6)


def test_percent_rounds_half_up(spark):
    df = spark.createDataFrame([(1, 8), (2, 3), (1, 3), (0, 5)], "a long, b long")
    got = [r[0] for r in df.select(measures.percent(F.col("a"), F.col("b"))).collect()]
    assert got == [D("12.50"), D("66.67"), D("33.33"), D("0.00")]
