"""What text filters remove one by one, in every order in which they could run.

Each document has a mask of the filters that it fails. The documents of a part are counted by mask, and the
counts become a decision diagram: one level for each filter, a branch for passing and one for failing, and in each
node the documents below it. Two neighbouring filters change places by a swap of their levels, so
all orders are reached without counting anew. In each order, the path on which a document passes everything shows what every step keeps and removes.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: The filters in the order of their bits: few words, repeated words, many capitals, markup, copy of another text.
FILTERS = "ABCDE"
COPY = 1 << FILTERS.index("E")
Counts = tuple[int, ...]


def text_failures(text: Column) -> Column:
    """The bits of the filters that look at one text alone."""
    words = F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != "")
    n, different = F.size(words), F.size(F.array_distinct(words))
    capitals = F.length(F.regexp_replace(text, "[^A-Z]+", ""))
    fails = [n < 200, 100 * different < 50 * n, 100 * capitals > 3 * F.length(text), text.rlike("[#$%&*|]")]
    return sum((F.when(f, 1 << i).otherwise(0) for i, f in enumerate(fails)), F.lit(0))


def failure_counts(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", part: str = "lang") -> DataFrame:
    """Documents by ``part`` and ``mask``: all (``n``), those of good quality (``good``) and toxic ones (``toxic``)."""
    known = labels.groupBy(F.col("doc_id").alias("labelled")).agg((F.max("quality") == 1).alias("good"), (F.max("toxic") == 1).alias("toxic"))
    whole = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(part), F.lit("")).alias("part"),
                       text_failures(whole).alias("mask"), F.unhex(F.sha2(whole, 256)).alias("print"))
    labelled = rows.join(known, rows["doc_id"] == known["labelled"], "left").select(
        "print", "mask", "part", "doc_id", *[F.coalesce(c, F.lit(False)).alias(c) for c in ("good", "toxic")])
    # Copies are counted before they meet, so a text has a few rows however often it occurs.
    kinds = labelled.groupBy("print", "mask", "part", "good", "toxic").agg(F.count("*").alias("n"), F.min("doc_id").alias("first"))
    place = F.row_number().over(Window.partitionBy("print").orderBy(F.col("first").asc_nulls_last(), "part", "good", "toxic"))
    original = F.when(place == 1, 1).otherwise(0)
    both = F.array(F.struct("mask", original.cast("long").alias("n")), F.struct((F.col("mask") + COPY).alias("mask"), (F.col("n") - original).alias("n")))
    split = kinds.select("part", "good", "toxic", both.alias("both")).select("part", "good", "toxic", F.inline("both"))
    return split.groupBy("part", "mask").agg(F.sum("n").alias("n"), *[F.sum(F.when(F.col(c), F.col("n")).otherwise(0)).alias(c) for c in ("good", "toxic")])


class Diagram:
    """A decision diagram over failure masks. Equal branches are one node; a node's ``totals`` are the counts of all masks below it."""

    def __init__(self, counts: dict[int, Counts], n_filters: int):
        self.children: list[tuple[int, int] | None] = []
        self.totals: list[Counts] = []
        self._known: dict = {}
        self.root = self._built(counts, n_filters, 0, 0)

    def _add(self, key: tuple, children: tuple[int, int] | None, totals: Counts) -> int:
        if key not in self._known:
            self._known[key] = len(self.totals)
            self.children.append(children)
            self.totals.append(totals)
        return self._known[key]

    def _node(self, passing: int, failing: int) -> int:
        totals = tuple(a + b for a, b in zip(self.totals[passing], self.totals[failing]))
        return self._add(("node", passing, failing), (passing, failing), totals)

    def _built(self, counts: dict[int, Counts], n_filters: int, level: int, mask: int) -> int:
        if level == n_filters:
            found = counts.get(mask, (0, 0, 0))
            return self._add(("counts", found), None, found)
        return self._node(self._built(counts, n_filters, level + 1, mask), self._built(counts, n_filters, level + 1, mask | 1 << level))

    def swap(self, level: int) -> None:
        """Exchanges the filters of a level and the next one; all other levels stay."""
        self.root = self._swapped(self.root, level)

    def _swapped(self, node: int, level: int) -> int:
        passing, failing = self.children[node]
        if level:
            return self._node(self._swapped(passing, level - 1), self._swapped(failing, level - 1))
        (both_pass, second_fails), (first_fails, both_fail) = self.children[passing], self.children[failing]
        return self._node(self._node(both_pass, first_fails), self._node(second_fails, both_fail))

    def steps(self) -> Iterator[tuple[Counts, Counts]]:
        """What each level keeps and removes on the path of documents that pass everything before."""
        node = self.root
        while self.children[node]:
            node, failing = self.children[node]
            yield self.totals[node], self.totals[failing]


def adjacent_swaps(n: int) -> Iterator[int]:
    """Swaps of neighbours that lead through all orders of ``n`` things: the last one moves to the front and back, and between, the others take a step."""
    if n > 1:
        for turn, others in enumerate([*adjacent_swaps(n - 1), None]):
            yield from range(n - 1) if turn % 2 else range(n - 2, -1, -1)
            if others is not None:
                yield others + 1 - turn % 2


def audit_part(counts: dict[int, Counts], filters: str = FILTERS) -> list[tuple]:
    """Filter order, step, documents kept, removed, redundant, failing this filter alone, good and toxic ones lost, and removals over all orders."""
    diagram, order, rows = Diagram(counts, len(filters)), list(filters), []
    failing = {f: sum(c[0] for mask, c in counts.items() if mask >> i & 1) for i, f in enumerate(filters)}
    alone = {f: counts.get(1 << i, (0,))[0] for i, f in enumerate(filters)}
    over_orders = dict.fromkeys(filters, 0)
    for swap in [None, *adjacent_swaps(len(filters))]:
        if swap is not None:
            diagram.swap(swap)
            order[swap:swap + 2] = order[swap + 1], order[swap]
        for step, (f, (kept, removed)) in enumerate(zip(order, diagram.steps()), 1):
            over_orders[f] += removed[0]
            rows.append(("".join(order), step, kept[0], removed[0], failing[f] - removed[0], alone[f], removed[1], removed[2]))
    return [(*row, over_orders[row[0][row[1] - 1]]) for row in rows]


def filter_audit(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", part: str = "lang") -> DataFrame:
    """A row for each part, order of the five filters and step, with what the step keeps, removes and loses.

    A text fails A with under 200 words, B if under half of its words are different, C if over 3% of its characters are
    capitals A-Z, D if it holds any of ``#$%&*|``, and E if a row with a smaller ``doc_id`` has the same text. ``redundant``
    documents fail the filter too but went before, ``unique_fails`` fail no other, and ``shapley`` adds up the filter's
    removals over all orders. ``good_lost`` and ``toxic_lost`` are removed documents that ``labels`` marks so.

    A null text counts as empty and a null part as the empty string. Of equal texts exactly one row passes E, also where
    ids are null (these come last) or repeated. Repeated labels count as the highest one, and documents without a label
    are neither good nor toxic. An empty table has no parts and gives no rows.
    """
    counts = failure_counts(docs, labels, doc_id, text, part).groupBy("part").agg(F.collect_list(F.struct("mask", "n", "good", "toxic")).alias("counts"))

    def audit(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns = ["part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]
        for frame in frames:
            for name, listed in zip(frame["part"], frame["counts"]):
                found = audit_part({c["mask"]: (c["n"], c["good"], c["toxic"]) for c in listed})
                yield pd.DataFrame([(name, *row) for row in found], columns=columns)

    return counts.mapInPandas(audit, "part string, filter_order string, step int, kept long, removed long, redundant long, "
                                     "unique_fails long, good_lost long, toxic_lost long, shapley long")
