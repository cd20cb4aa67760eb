"""Connected components of a graph that is spread over a cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.sources.tables import written


def _to_smallest(links: DataFrame) -> DataFrame:
    """Links every neighbour of a node to the node's smallest neighbour."""
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    return links.join(least, "a")


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` for every node of ``links`` (``a``, ``b``) but the smallest of each component, which names it.

    Each round first moves larger neighbours, then smaller ones, to the
    smallest node nearby, until every node hangs on its component's smallest
    one. The number of rounds grows with the logarithm of the longest chain. Every round is
    written to the shared folder. Nulls and links from a node to itself are ignored.
    """
    now = written(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    mark = None
    while True:
        both = now.union(now.select("b", "a"))
        larger = (_to_smallest(both).where("b > a")
                  .select(F.col("b").alias("a"), F.least("a", "least").alias("b")).distinct())
        smaller = _to_smallest(larger)
        stars = (smaller.where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
                 .union(smaller.select("a", F.col("least").alias("b"))).distinct())
        now = written(stars, "links")
        before, mark = mark, now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if mark == before:
            return now.select(F.col("a").alias("node"), F.col("b").alias("component"))
