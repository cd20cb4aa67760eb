"""Checks of landed batches and of landed events against the enrichment rules."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.functions.rules import BATCH_TIME_REGEX, cart_size, file_name, matches_batch_pattern
from cartwheel.operators.profile import event_money
from cartwheel.schemas import EVENT_COLUMNS


def batch_time(path):
    """Time stamped in a name of the exact form enriched_carts_YYYYMMDD_HHMMSS.json; NULL for other names and impossible times."""
    stamp = F.regexp_extract(file_name(path), BATCH_TIME_REGEX, 1)
    written_out = F.regexp_replace(stamp, r"(\d{4})(\d\d)(\d\d)_(\d\d)(\d\d)(\d\d)", "$1-$2-$3 $4:$5:$6")
    return written_out.try_cast("timestamp_ntz")


def landed_batch_validation(landed: DataFrame) -> DataFrame:
    """One row per landed file: name check, batch time, counts of records, NULL keys, repeats, missing and late times.

    Identical records are grouped first (their copy counts become weights),
    then folded per file. Most records differ, so they are shuffled before they are
    grouped: the tasks that read the table would otherwise keep nearly all they read in memory.
    """
    keys = ["source_file", *EVENT_COLUMNS]
    groups = landed.repartition(*keys).groupBy(*keys).agg(F.count(F.lit(1)).alias("__copies"))
    w = F.col("__copies")
    bt = batch_time(F.col("source_file"))
    late = F.col("event_timestamp") < bt - F.expr("INTERVAL 1 HOUR")
    per_file = groups.groupBy("source_file").agg(
        F.sum(w).cast("long").alias("records"),
        F.sum(F.when(F.col("cart_id").isNull(), w).otherwise(F.lit(0))).cast("long").alias("null_key_records"),
        (F.sum(w) - F.count(F.lit(1))).cast("long").alias("repeated_records"),
        F.sum(F.when(F.col("event_timestamp").isNull(), w).otherwise(F.lit(0))).cast("long").alias("null_time_records"),
        F.sum(F.when(F.coalesce(late, F.lit(False)), w).otherwise(F.lit(0))).cast("long").alias("late_records"),
        F.min("event_timestamp").alias("min_event_time"),
        F.max("event_timestamp").alias("max_event_time"),
    )
    return per_file.select(
        "source_file", matches_batch_pattern(F.col("source_file")).alias("matches_pattern"),
        batch_time(F.col("source_file")).alias("batch_time"),
        "records", "null_key_records", "repeated_records", "null_time_records", "late_records",
        "min_event_time", "max_event_time")


def event_rule_violations(events: DataFrame) -> DataFrame:
    """Rows checked and rows breaking each enrichment rule, from one pass over the events."""
    e = event_money(events)
    ab, rev, pot, cv = (F.col(c) for c in ("abandoned", "revenue", "potential_revenue", "cart_value"))
    zero = F.lit(0)
    split_checked = ab.isNotNull() & rev.isNotNull() & pot.isNotNull() & cv.isNotNull()
    split_ok = F.when(ab, (rev == zero) & (pot == cv)).otherwise((rev == cv) & (pot == zero))
    size_checked = F.col("cart_size_category").isNotNull() & cv.isNotNull()
    size_ok = F.col("cart_size_category") == cart_size(cv)
    reason_checked = ab.isNotNull()
    reason_bad = (ab == F.lit(False)) & F.col("abandonment_reason").isNotNull()
    units_checked = F.col("product_count").isNotNull() & F.col("total_quantity").isNotNull()
    units_bad = F.col("product_count") > F.col("total_quantity")

    def counts(name, checked, bad):
        return [F.count(F.when(checked, 1)).alias(f"{name}__c"),
                F.count(F.when(checked & bad, 1)).alias(f"{name}__v")]

    rules = [
        ("revenue_split", split_checked, ~split_ok),
        ("size_band", size_checked, ~size_ok),
        ("reason_without_abandon", reason_checked, reason_bad),
        ("units_over_total", units_checked, units_bad),
    ]
    aggs = [c for name, chk, bad in rules for c in counts(name, chk, bad)]
    one = e.agg(*aggs)
    stack = ", ".join(f"'{name}', `{name}__c`, `{name}__v`" for name, _, _ in rules)
    return one.selectExpr(f"stack({len(rules)}, {stack}) as (rule, checked, violations)")
