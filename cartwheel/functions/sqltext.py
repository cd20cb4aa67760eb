"""Builders of DuckDB expressions used by the reference SQL kept beside each job.

They state the same exact arithmetic as ``measures``: integer sums and
counts, half-up rounding by integer division, and decimal results built by
multiplying an integer with an exact power of ten.
"""

from __future__ import annotations


def unit(scale: int) -> str:
    return "1" if scale == 0 else f"CAST('0.{'0' * (scale - 1)}1' AS DECIMAL({scale + 1},{scale}))"


def half_up_div(num: str, den: str) -> str:
    """round_half_away_from_zero(num / den) for integer num and positive integer den."""
    n, d = f"CAST(({num}) AS HUGEINT)", f"CAST(({den}) AS HUGEINT)"
    return (f"(CASE WHEN {n} < 0 THEN -((2 * (-{n}) + {d}) // (2 * {d})) "
            f"ELSE (2 * {n} + {d}) // (2 * {d}) END)")


def scaled(units: str, scale: int, precision: int) -> str:
    return f"CAST(CAST(({units}) AS DECIMAL(38,0)) * {unit(scale)} AS DECIMAL({precision},{scale}))"


def unscaled_sum(expr: str, in_scale: int) -> str:
    return f"SUM(CAST(({expr}) * {10 ** in_scale} AS HUGEINT))"


def mean(expr: str, in_scale: int, out_scale: int, precision: int) -> str:
    n = f"COUNT({expr})"
    num = f"{unscaled_sum(expr, in_scale)} * {10 ** (out_scale - in_scale)}"
    return f"(CASE WHEN {n} > 0 THEN {scaled(half_up_div(num, n), out_scale, precision)} END)"


def ratio(num_units: str, den: str, in_scale: int, out_scale: int, precision: int, multiplier: int = 1) -> str:
    num = f"CAST(({num_units}) AS HUGEINT) * {multiplier * 10 ** (out_scale - in_scale)}"
    return f"(CASE WHEN ({den}) > 0 THEN {scaled(half_up_div(num, den), out_scale, precision)} END)"


def percent(part: str, whole: str, scale: int = 2, precision: int = 5) -> str:
    return ratio(part, whole, 0, scale, precision, multiplier=100)


def count_if(cond: str) -> str:
    return f"CAST(SUM(CASE WHEN {cond} THEN 1 ELSE 0 END) AS BIGINT)"
