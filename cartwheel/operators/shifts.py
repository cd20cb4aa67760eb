"""Dates at which the share of abandoned carts changed, for each device type and product category."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.functions.measures import percent
from cartwheel.operators.summaries import valid_rows

#: A split has to make the daily counts at least e^4, about 55 times, as likely.
MIN_GAIN = 4.0
TIE = 1e-9


def log_likelihood(abandoned: np.ndarray, carts: np.ndarray) -> np.ndarray:
    """How likely so many abandoned carts are at their own rate, as a logarithm."""
    parts = [np.where(n > 0, n * np.log(np.maximum(n, 1) / carts), 0.0) for n in (abandoned, carts - abandoned)]
    return parts[0] + parts[1]


def steady_parts(abandoned: np.ndarray, carts: np.ndarray, min_gain: float) -> list[tuple[int, int]]:
    """Cuts a series of daily counts where its rate shifts most, then both sides likewise; gives the parts as positions."""
    sums = [np.concatenate(([0], np.cumsum(n))) for n in (abandoned, carts)]
    waiting, steady = [(0, len(carts))], []
    while waiting:
        start, stop = waiting.pop()
        cuts = np.arange(start + 1, stop)
        if len(cuts):
            between = lambda a, b: log_likelihood(*(s[b] - s[a] for s in sums))
            gains = between(start, cuts) + between(cuts, stop) - between(start, stop)
            if gains.max() >= min_gain:
                cut = int(cuts[np.argmax(gains >= gains.max() - TIE)])
                waiting += [(start, cut), (cut, stop)]
                continue
        steady.append((start, stop))
    return sorted(steady)


def abandonment_rate_shifts(cleaned: DataFrame, min_gain: float = MIN_GAIN) -> DataFrame:
    """Periods of steady abandonment for each device type and product category; a new period starts where the rate shifted.

    Carts are counted by day first, so a series is never longer than the calendar, however many carts it has.
    """
    series = F.array(*[F.struct(F.lit(name).alias("dimension"), F.col(column).alias("value"))
                       for name, column in (("device", "device_type"), ("category", "primary_category"))])
    days = (valid_rows(cleaned).where("transaction_date IS NOT NULL").select("transaction_date", "abandoned", F.inline(series))
            .groupBy("dimension", "value", "transaction_date").agg(F.count("*").alias("carts"), F.count_if("abandoned").alias("abandoned_carts")))

    def periods(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values("transaction_date", ignore_index=True)
        abandoned, carts, dates = (frame[c].to_numpy() for c in ("abandoned_carts", "carts", "transaction_date"))
        rows = [(frame.dimension[0], frame.value[0], dates[a], dates[b - 1], carts[a:b].sum(), abandoned[a:b].sum())
                for a, b in steady_parts(abandoned, carts, min_gain)]
        return pd.DataFrame(rows, columns=["dimension", "value", "from_date", "to_date", "carts", "abandoned_carts"])

    found = days.groupBy("dimension", "value").applyInPandas(
        periods, "dimension string, value string, from_date date, to_date date, carts long, abandoned_carts long")
    return found.withColumn("abandonment_rate", percent(F.col("abandoned_carts"), F.col("carts")))
