"""Fingerprints of documents that stay alike when parts of the text change.

A hash of the last seven bytes decides where a chunk ends, so the same passage
is cut the same way wherever it stands. Each chunk gives one letter of the
signature. A fingerprint holds the signatures for a block size and for twice
that size; two fingerprints can be compared if they have a block size in common.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW = 7
CHUNKS = 64
LETTERS = np.frombuffer(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", np.uint8)


def rolling_hashes(data: np.ndarray) -> np.ndarray:
    """At each byte a hash of it and the six before it."""
    values = (data.astype(np.uint32) + np.uint32(1)) * np.uint32(0x9E3779B1)
    rolled = values.copy()
    for back in range(1, min(WINDOW, len(data))):
        values *= np.uint32(0x01000193)
        rolled[back:] += values[:-back]
    rolled ^= rolled >> np.uint32(15)
    rolled *= np.uint32(0x85EBCA6B)
    return rolled ^ (rolled >> np.uint32(13))


def signature(rolled: np.ndarray, ends: np.ndarray) -> str:
    """A letter for each chunk; the last of at most 64 takes all that is left of the text."""
    starts = np.concatenate(([0], ends[:CHUNKS - 1] + 1))
    starts = starts[starts < len(rolled)]
    chunks = np.add.reduceat(rolled, starts, dtype=np.uint32)
    return LETTERS[(chunks * np.uint32(0xC2B2AE35)) >> np.uint32(26)].tobytes().decode()


def piecewise_hash(text: str) -> str:
    """``block size:signature:signature at twice that size`` of the whole text; an empty text is ``4::``."""
    data = np.frombuffer(text.encode("utf-8"), np.uint8)
    if not len(data):
        return "4::"
    rolled, bits = rolling_hashes(data), max(2, (len(data) // CHUNKS).bit_length() - 2)
    ends = np.flatnonzero((rolled & np.uint32((1 << bits) - 1)) == 0)
    while len(ends) >= CHUNKS and bits < 31:
        bits += 1
        ends = ends[(rolled[ends] & np.uint32((1 << bits) - 1)) == 0]
    wider = ends[(rolled[ends] & np.uint32((2 << bits) - 1)) == 0]
    return f"{1 << bits}:{signature(rolled, ends)}:{signature(rolled, wider)}"


def fingerprints(docs: DataFrame, text: str = "text", into: str = "fingerprint") -> DataFrame:
    """All rows and columns of ``docs``, and the fingerprint of the whole text in the column ``into``.

    A null counts as an empty text. Equal texts have equal fingerprints, and rows keep their order and their
    partitions, so the work is spread as the texts are. A column that is already called ``into`` is replaced.
    """
    @F.pandas_udf("string")
    def marks(texts: pd.Series) -> pd.Series:
        return texts.map(piecewise_hash)

    return docs.withColumn(into, marks(F.coalesce(F.col(text), F.lit(""))))


def likeness(one: Column, other: Column) -> Column:
    """How alike two fingerprints are, from 0 to 1: 1 less the edit distance of their signatures as a share of the longer one.

    It is 0 without a common block size and null if a fingerprint is null. Equal fingerprints give 1.
    """
    a, b = F.split(one, ":"), F.split(other, ":")
    size_a, size_b = a[0].cast("long"), b[0].cast("long")

    def alike(x: Column, y: Column) -> Column:
        longer = F.greatest(F.length(x), F.length(y))
        return F.when(longer == 0, 0.0).otherwise(1 - F.levenshtein(x, y) / longer)

    return (F.when(one == other, 1.0)
            .when(size_a == size_b, F.greatest(alike(a[1], b[1]), alike(a[2], b[2])))
            .when(size_a == 2 * size_b, alike(a[1], b[2]))
            .when(size_b == 2 * size_a, alike(a[2], b[1]))
            .when(one.isNotNull() & other.isNotNull(), 0.0))
