"""Deduplicate staged cart versions and merge them into the main cart table.

The latest version of a cart is its row with the greatest event time (NULL
lowest), ties broken by the other event fields, each descending with NULLs
last. Spark plans ``row_number() == 1`` as a partial top-1 on the map side
(``WindowGroupLimit``) before the shuffle on ``cart_id``, so a cart with many
versions sends at most one row per map task across the network.

The merge is one full outer join on ``cart_id`` between the stored table and
the winners; each column is chosen by whether a winner exists, so a NULL in
the winner overwrites a stored value.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.functions.joins import lookup_join, size_in_bytes
from cartwheel.functions.rows import repeat_rows
from cartwheel.schemas import EVENT_COLUMNS, PAYLOAD_COLUMNS
from cartwheel.session import ntz
from cartwheel.sources.tables import written

# Ranking fields of a cart version: event time first, then every other field.
RANK_FIELDS = ["event_timestamp"] + [c for c in PAYLOAD_COLUMNS if c != "event_timestamp"]


def rank_order(prefix: str = "") -> list[Column]:
    return [F.col(prefix + c).desc_nulls_last() for c in RANK_FIELDS]


def rank_key(prefix: str = "") -> Column:
    """The ranking as one struct; struct comparison puts NULL fields lowest, as the ranking does."""
    return F.struct(*[F.col(prefix + c).alias(c) for c in RANK_FIELDS])


def _numbered(staging: DataFrame, extra_order: list[Column] | None = None) -> DataFrame:
    w = Window.partitionBy("cart_id").orderBy(*(rank_order() + (extra_order or [])))
    return staging.filter(F.col("cart_id").isNotNull()).withColumn("__rn", F.row_number().over(w))


def latest_per_cart(staging: DataFrame) -> DataFrame:
    """One row per non-NULL cart_id: its highest-ranked staged version."""
    return _numbered(staging).filter(F.col("__rn") == 1).drop("__rn")


def staging_rejects(staged: DataFrame, join_options: dict | None = None) -> DataFrame:
    """Staged rows an upsert does not apply: NULL keys and every non-winning copy.

    ``staged`` carries ``source_file``; among exact repeats the copy from the
    greatest file name is the one applied. Identical rows are counted first
    (a map-side partial aggregate) and written, so staging is read once; each distinct row is matched to its
    cart's winner by a skew-aware lookup join, and the copies are expanded
    again, minus the one applied copy; no step sorts or gathers all rows of
    one cart in one task.
    """
    cols = EVENT_COLUMNS + ["source_file"]
    counted = written(staged.groupBy(*cols).agg(F.count(F.lit(1)).alias("__copies")), "counted-events")
    null_keys = (repeat_rows(counted.filter(F.col("cart_id").isNull()), "__copies")
                 .withColumn("reject_reason", F.lit("NULL_KEY")))
    copies = counted.filter(F.col("cart_id").isNotNull())
    w = Window.partitionBy("cart_id").orderBy(*(rank_order() + [F.col("source_file").desc_nulls_last()]))
    winners = (copies.withColumn("__rn", F.row_number().over(w)).filter(F.col("__rn") == 1)
               .select(*[F.col(c).alias("w_" + c) for c in cols]))
    # The winners are some of the counted rows, so they take no more than these.
    matched = lookup_join(copies, winners, "cart_id", "w_cart_id", "left", salt_seed=F.xxhash64(*[F.col(c) for c in cols]),
                          **{"dim_bytes": size_in_bytes(copies)} | (join_options or {}))
    same = None
    for c in cols[1:]:
        e = F.col(c).eqNullSafe(F.col("w_" + c))
        same = e if same is None else (same & e)
    remaining = matched.select(*cols, (F.col("__copies") - F.when(same, 1).otherwise(0)).alias("__left"))
    superseded = repeat_rows(remaining, "__left").withColumn("reject_reason", F.lit("SUPERSEDED"))
    return null_keys.unionByName(superseded.select(*cols, "reject_reason"))


def _sides(main: DataFrame, winners: DataFrame) -> DataFrame:
    target = main.select(
        "cart_id", *[F.col(c).alias("t_" + c) for c in PAYLOAD_COLUMNS + ["first_loaded_at", "last_updated_at"]],
        F.lit(True).alias("__t"))
    source = winners.select("cart_id", *[F.col(c).alias("s_" + c) for c in PAYLOAD_COLUMNS], F.lit(True).alias("__s"))
    return (target.join(source, "cart_id", "full_outer")
            .withColumn("__t", F.coalesce(F.col("__t"), F.lit(False)))
            .withColumn("__s", F.coalesce(F.col("__s"), F.lit(False))))


def _merged(joined: DataFrame, now: dt.datetime, apply: Column) -> DataFrame:
    stamp = ntz(now)
    return joined.select(
        "cart_id",
        *[F.when(apply, F.col("s_" + c)).otherwise(F.col("t_" + c)).alias(c) for c in PAYLOAD_COLUMNS],
        F.when(F.col("__t"), F.col("t_first_loaded_at")).otherwise(stamp).alias("first_loaded_at"),
        F.when(apply, stamp).otherwise(F.col("t_last_updated_at")).alias("last_updated_at"),
        "__t", "__s",
    )


def upsert(main: DataFrame, winners: DataFrame, now: dt.datetime, keep_flags: bool = False) -> DataFrame:
    """Merge one winner per cart into ``main``: update matches, insert new carts, keep the rest.

    No recency check: a winner replaces the stored row even when it is older.
    """
    out = _merged(_sides(main, winners), now, F.col("__s"))
    return out if keep_flags else out.drop("__t", "__s")


def guarded_upsert(main: DataFrame, winners: DataFrame, now: dt.datetime, keep_flags: bool = False) -> DataFrame:
    """As ``upsert``, but a stored cart is replaced only by a winner ranked at or above it."""
    joined = _sides(main, winners)
    newer = rank_key("s_") >= F.struct(*[F.col("t_" + c).alias(c) for c in RANK_FIELDS])
    apply = F.col("__s") & (~F.col("__t") | newer)
    out = _merged(joined.withColumn("__apply", apply), now, F.col("__apply")).drop("__apply")
    return out if keep_flags else out.drop("__t", "__s")


def upsert_counts(staging: DataFrame, merged_with_flags: DataFrame) -> DataFrame:
    """staging_rows, main_rows_before, main_rows_after, inserted_or_updated_rows, as one row.

    ``merged_with_flags`` is the output of ``upsert(..., keep_flags=True)``.
    Both inputs feed one global aggregate, so each is scanned once.
    """
    staged = staging.select(F.lit(1).alias("__staged"), F.lit(0).alias("__main"),
                            F.lit(False).alias("__t"), F.lit(False).alias("__s"))
    merged = merged_with_flags.select(F.lit(0).alias("__staged"), F.lit(1).alias("__main"), "__t", "__s")
    return staged.unionByName(merged).agg(
        F.coalesce(F.sum("__staged"), F.lit(0)).cast("long").alias("staging_rows"),
        F.count(F.when(F.col("__t"), 1)).alias("main_rows_before"),
        F.coalesce(F.sum("__main"), F.lit(0)).cast("long").alias("main_rows_after"),
        F.count(F.when(F.col("__s"), 1)).alias("inserted_or_updated_rows"),
    )


def change_audit(main: DataFrame, winners: DataFrame) -> DataFrame:
    """Per winner: INSERT or UPDATE, whether any field changes, and whether it is older than the stored row."""
    joined = _sides(main, winners).filter(F.col("__s"))
    differs = None
    for c in PAYLOAD_COLUMNS:
        d = ~F.col("s_" + c).eqNullSafe(F.col("t_" + c))
        differs = d if differs is None else (differs | d)
    older = F.coalesce(F.col("s_event_timestamp") < F.col("t_event_timestamp"), F.lit(False))
    return joined.select(
        "cart_id",
        F.when(F.col("__t"), F.lit("UPDATE")).otherwise(F.lit("INSERT")).alias("action"),
        F.when(F.col("__t"), differs).otherwise(F.lit(True)).alias("changed"),
        F.when(F.col("__t"), older).otherwise(F.lit(False)).alias("older_than_stored"),
    )


def cart_id_collisions(staged: DataFrame, main: DataFrame) -> DataFrame:
    """Cart ids carried by more than one shopper across staged and stored rows."""
    rows = (staged.filter(F.col("cart_id").isNotNull()).select("cart_id", "user_id")
            .unionByName(main.select("cart_id", "user_id")))
    return (rows.groupBy("cart_id")
            .agg(F.count_distinct("user_id").alias("user_count"), F.count(F.lit(1)).alias("row_count"))
            .filter(F.col("user_count") > 1))
