"""Near-duplicate documents by SimHash fingerprints of word shingles.

Two 64-bit fingerprints that differ in at most ``BITS`` bits differ in at most
that many of their eight bytes, so at least ``8 - BITS`` byte positions agree.
Postings are keyed by groups of three byte positions, chosen so that any five
agreeing positions contain a whole group. Fingerprints that meet in a posting
list are kept if enough of their bytes agree, and then compared bit by bit.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from cartwheel.llm.components import connected_components
from cartwheel.llm.tokens import LOWER, by_size
from cartwheel.sources.tables import written

SHINGLE_WORDS = 3
SEED = 42
BITS = 3
SHARED_BYTES = 8 - BITS
#: Any five of eight positions have three in one half, so the threes of both halves reach every pair.
GROUPS = [*itertools.combinations(range(4), 3), *itertools.combinations(range(4, 8), 3)]
#: Each bit of a byte in a byte of its own, so that one addition counts eight bits of up to 255 hashes.
LANES = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").view("<u8").ravel()


def shingle_hashes(text: str) -> list[int]:
    """Hashes of a text's word shingles, repeats included; of the whole sequence if it is shorter than a shingle."""
    words = text.encode("utf-8").translate(LOWER).split()
    if len(words) < SHINGLE_WORDS:
        return [xxh64_intdigest(b" ".join(words), SEED)] if words else []
    return [xxh64_intdigest(b"%b %b %b" % s, SEED) for s in zip(words, words[1:], words[2:])]


def simhash(hashes: list[int]) -> int:
    """The fingerprint, whose bits are 1 where over half of the hashes have a 1."""
    n = len(hashes)
    if not n:
        return 0
    lanes = LANES[np.array(hashes, "<u8").view(np.uint8).reshape(n, 8)]
    counts = np.add.reduceat(lanes, np.arange(0, n, 255), axis=0).view(np.uint8).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(counts * 2 > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id`` and ``fingerprint`` (its 64 bits as a long) of every row. A null, empty or blank text has fingerprint 0."""
    def compute(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found = np.array([simhash(shingle_hashes(t)) for t in frame["text"].fillna("")], np.uint64)
            yield pd.DataFrame({"doc_id": frame["doc_id"], "fingerprint": found.view(np.int64)})

    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    return rows.mapInPandas(compute, "doc_id long, fingerprint long")


def near(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Whether fingerprints agree in enough bytes and then differ in few enough bits."""
    differ = np.asarray(one ^ other, np.uint64).reshape(-1)
    close = (differ.view(np.uint8).reshape(-1, 8) == 0).sum(axis=1) >= SHARED_BYTES
    close[close] = np.bitwise_count(differ[close]) <= BITS
    return close


def list_links(prints: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Links that connect whatever is connected within one posting list: a place, and the places first reached from it.

    Every fingerprint is compared with those not yet reached, so a family of
    many near copies costs about one comparison each and gives a tree, not all its pairs.
    """
    rest = np.arange(len(prints))
    while len(rest) > 1:
        queue, rest = [rest[:1]], rest[1:]
        while queue and len(rest):
            reached = queue.pop()
            for at in reached.tolist():
                close = near(prints[at], prints[rest])
                if close.any():
                    yield at, rest[close]
                    queue.append(rest[close])
                    rest = rest[~close]
                if not len(rest):
                    break


def _links(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Links within the posting lists of a partition that is sorted by list."""
    held = None
    for frame in itertools.chain(frames, [None]):
        if frame is not None:
            held = frame if held is None else pd.concat([held, frame], ignore_index=True)
        if held is None or not len(held):
            continue
        group, posting = held["group"].to_numpy(), held["posting"].to_numpy()
        starts = np.flatnonzero(np.concatenate(([True], (group[1:] != group[:-1]) | (posting[1:] != posting[:-1]))))
        whole = len(held) if frame is None else starts[-1]  # the last list may go on in the next batch
        size = np.diff(np.concatenate((starts, [len(held)])))
        prints, nodes = held["fingerprint"].to_numpy().view(np.uint64), held["node"].to_numpy()
        a, b = [], []
        pairs = starts[(size == 2) & (starts < whole)]  # by far the most lists
        pairs = pairs[near(prints[pairs], prints[pairs + 1])] if len(pairs) else pairs
        a.append(nodes[pairs]), b.append(nodes[pairs + 1])
        for start, n in zip(starts[(size > 2) & (starts < whole)], size[(size > 2) & (starts < whole)]):
            for at, others in list_links(prints[start:start + n]):
                a.append(np.full(len(others), nodes[start + at])), b.append(nodes[start + others])
        yield pd.DataFrame({"a": np.concatenate(a), "b": np.concatenate(b)}).drop_duplicates()
        held = held.iloc[whole:].reset_index(drop=True)


def fingerprint_links(nodes: DataFrame) -> DataFrame:
    """Links (``a``, ``b``) between near fingerprints, enough to connect all that are connected.

    ``nodes`` has distinct ``fingerprint`` values, each with its own number ``node``.
    """
    postings = F.array(*[F.struct(F.lit(g).cast("byte").alias("group"),
                                  F.col("fingerprint").bitwiseAND(F.lit(sum(0xFF << 8 * p for p in group) - (1 << 64) * (7 in group))).alias("posting"))
                         for g, group in enumerate(GROUPS)])
    lists = nodes.select("node", "fingerprint", F.inline(postings))
    return (lists.repartition("group", "posting").sortWithinPartitions("group", "posting")
            .mapInPandas(_links, "a long, b long"))


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hexadecimal digits) and ``component_id`` of every row.

    Texts are near if their fingerprints differ in at most three bits; a
    component holds all that near texts connect, and is named by its smallest
    ``doc_id``. Null, empty and blank texts share fingerprint 0 and are
    linked like any other. Repeated rows stay; other columns are ignored. Rows
    without a ``doc_id`` get a component only from rows that have one.
    """
    prints = written(fingerprints(docs, doc_id, text), "fingerprints")
    # Copies share a fingerprint: only one row for each goes into the search.
    nodes = written(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node")), "distinct-fingerprints")
    components = connected_components(fingerprint_links(nodes.where("node IS NOT NULL")))
    named = (nodes.join(components, "node", "left")
             .select(F.col("fingerprint"), F.coalesce("component", "node").alias("component_id")))
    return (prints.join(named, "fingerprint")
            .select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"))
