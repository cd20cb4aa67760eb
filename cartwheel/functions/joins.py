"""Lookup joins that stay fast when the dimension is large or the facts are skewed.

A lookup join attaches at most one dimension row (unique on its key) to each
fact row. A dimension that takes at most ``broadcast_bytes`` is
broadcast, so the facts are never shuffled for it. A larger dimension is
joined by shuffle; a key with more than ``hot_rows`` fact rows is salted over
as many tasks as it has times that number, and only its dimension row is
replicated, so one hot key (a shared kiosk account, a best-selling product)
cannot pile a third of the facts into one task. Facts without a key match
nothing and are spread as well. The set of hot keys is broadcast; its size
is bounded by fact rows / ``hot_rows``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Dimensions up to this size are broadcast.
BROADCAST_BYTES = 128 << 20
# A key with this many fact rows is split over several tasks.
HOT_ROWS = 1_000_000
# Tasks over which facts without a key are spread.
NULL_SALTS = 1024


def size_in_bytes(df: DataFrame) -> int:
    """About what all rows take in memory: eight bytes for each column, and the length of texts and nested values."""
    texts = [F.col(f.name) for f in df.schema if isinstance(f.dataType, T.StringType)]
    nested = [F.to_json(f.name) for f in df.schema if isinstance(f.dataType, (T.ArrayType, T.MapType, T.StructType))]
    row = sum((F.coalesce(F.octet_length(c), F.lit(0)) for c in texts + nested), F.lit(8 * len(df.columns)).cast("long"))
    return df.agg(F.sum(row)).first()[0] or 0


def lookup_join(facts: DataFrame, dim: DataFrame, fact_key: str, dim_key: str, how: str = "left",
                broadcast_bytes: int = BROADCAST_BYTES, hot_rows: int = HOT_ROWS,
                salt_seed: Column | None = None, dim_bytes: int | None = None, keys: DataFrame | None = None) -> DataFrame:
    """Join ``facts`` to ``dim`` on ``facts[fact_key] == dim[dim_key]``.

    ``dim`` must be unique on ``dim_key``. ``salt_seed`` is a deterministic
    per-fact-row column used to spread hot keys (defaults to a hash of all
    fact columns), so a recomputed task gets the same assignment.
    ``dim_bytes`` is a known upper bound on the dimension's size; without it
    the dimension is measured. ``keys`` has the facts' keys in a column of the
    same name and costs less to read than ``facts``; hot keys are then counted there.
    """
    if (size_in_bytes(dim) if dim_bytes is None else dim_bytes) <= broadcast_bytes:
        return facts.join(F.broadcast(dim), facts[fact_key] == dim[dim_key], how)

    hot = ((facts if keys is None else keys).groupBy(F.col(fact_key).alias("__hot_key")).count()
           .filter((F.col("count") >= hot_rows) & F.col("__hot_key").isNotNull())
           .select("__hot_key", F.ceil(F.col("count") / hot_rows).alias("__salts")))
    seed = salt_seed if salt_seed is not None else F.xxhash64(*[F.col(c) for c in facts.columns])
    salted_facts = (
        facts.join(F.broadcast(hot), facts[fact_key] == F.col("__hot_key"), "left")
        .withColumn("__salt", F.when(F.col("__hot_key").isNotNull(), F.pmod(seed, F.col("__salts")))
                    .when(facts[fact_key].isNull(), F.pmod(seed, F.lit(NULL_SALTS)))
                    .otherwise(F.lit(0)))
        .drop("__hot_key", "__salts")
    )
    salted_dim = (
        dim.join(F.broadcast(hot), dim[dim_key] == F.col("__hot_key"), "left")
        .withColumn("__salt", F.explode(
            F.sequence(F.lit(0).cast("long"), F.coalesce(F.col("__salts"), F.lit(1)) - 1)))
        .drop("__hot_key", "__salts")
        .withColumnRenamed("__salt", "__dim_salt")
    )
    cond = (salted_facts[fact_key] == salted_dim[dim_key]) & (salted_facts["__salt"] == salted_dim["__dim_salt"])
    return salted_facts.join(salted_dim, cond, how).drop("__salt", "__dim_salt")
