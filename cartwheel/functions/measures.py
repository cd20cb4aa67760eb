"""Exact aggregate measures.

Means and ratios are computed from integer sums and counts with half-up
rounding, so they never round twice (Spark's ``avg`` rounds to the input
scale + 4 first). Every measure is a plain ``sum``/``count`` underneath and
therefore aggregates partially on the map side.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_WIDE = T.DecimalType(38, 0)


def _unit(scale: int) -> Column:
    """Exact 10**-scale as a decimal literal."""
    if scale == 0:
        return F.lit(1).cast(T.DecimalType(1, 0))
    return F.lit("0." + "0" * (scale - 1) + "1").cast(T.DecimalType(scale + 1, scale))


def half_up_div(num: Column, den: Column) -> Column:
    """round_half_away_from_zero(num / den) for an integral num and a positive integral den."""
    q = num.cast(_WIDE)
    d = den.cast(_WIDE)
    magnitude = F.call_function("div", (F.lit(2) * F.abs(q) + d).cast(_WIDE), (F.lit(2) * d).cast(_WIDE))
    return F.when(q < 0, -magnitude).otherwise(magnitude)


def scaled(units: Column, scale: int, precision: int) -> Column:
    """An integral count of 10**-scale units as decimal(precision, scale)."""
    return (units.cast(_WIDE) * _unit(scale)).cast(T.DecimalType(precision, scale))


def unscaled_sum(col: Column, in_scale: int) -> Column:
    """Sum of an integer or decimal column in units of 10**-in_scale, as an exact integer. Only the sum is scaled, not every row."""
    return (F.sum(col) * F.lit(10 ** in_scale)).cast(_WIDE)


def exact_mean(col: Column, in_scale: int, out_scale: int, precision: int) -> Column:
    """Mean of non-NULL values, exact, rounded half up to out_scale; NULL when none."""
    total = unscaled_sum(col, in_scale)
    n = F.count(col)
    num = total * F.lit(10 ** (out_scale - in_scale)).cast(_WIDE)
    return F.when(n > 0, scaled(half_up_div(num, n), out_scale, precision))


def ratio(num_units: Column, den: Column, in_scale: int, out_scale: int, precision: int,
          multiplier: int = 1) -> Column:
    """num * multiplier / den rounded half up to out_scale; NULL when den is 0 or NULL.

    ``num_units`` is an exact integer count of 10**-in_scale units.
    """
    num = num_units.cast(_WIDE) * F.lit(multiplier * 10 ** (out_scale - in_scale)).cast(_WIDE)
    return F.when(den > 0, scaled(half_up_div(num, den), out_scale, precision))


def percent(part: Column, whole: Column, scale: int = 2, precision: int = 5) -> Column:
    """part * 100 / whole, half up."""
    return ratio(part, whole, 0, scale, precision, multiplier=100)


def count_if(cond: Column) -> Column:
    """Rows where cond holds; NULL over no rows, like a SQL SUM of CASE."""
    return F.sum(F.when(cond, F.lit(1)).otherwise(F.lit(0))).cast("long")


def sum_if(cond: Column, value: Column) -> Column:
    return F.sum(F.when(cond, value).otherwise(F.lit(0)))
