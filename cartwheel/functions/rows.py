"""Expanding counted rows back into copies, spread over tasks when a count is large."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Copies generated by one task for one counted row.
CHUNK_ROWS = 100_000


def repeat_rows(df: DataFrame, count_col: str, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Each row repeated ``count_col`` times (rows with a count of 0 or less vanish).

    Rows with small counts are expanded where they are. A row whose count
    exceeds ``chunk_rows`` is first split into chunks, and the chunks are
    hash-partitioned before expansion, so one heavily repeated row is
    produced by many tasks instead of one.
    """
    n = F.col(count_col)
    cols = [c for c in df.columns if c != count_col]
    small = (df.filter((n > 0) & (n <= chunk_rows))
             .select(*cols, F.explode(F.sequence(F.lit(1), n.cast("long"))).alias("__copy")))
    big = df.filter(n > chunk_rows)
    chunks = big.select(*cols, n.cast("long").alias("__n"),
                        F.explode(F.sequence(F.lit(0).cast("long"), ((n - 1) / F.lit(chunk_rows)).cast("long")))
                        .alias("__chunk"))
    spread = (chunks.repartition(F.xxhash64(*[F.col(c) for c in cols], F.col("__chunk")))
              .select(*cols, F.explode(F.sequence(
                  F.lit(1).cast("long"),
                  F.least(F.lit(chunk_rows).cast("long"), F.col("__n") - F.col("__chunk") * F.lit(chunk_rows))))
                      .alias("__copy")))
    return small.unionByName(spread).drop("__copy")
