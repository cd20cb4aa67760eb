"""Ranked search for texts that share words with a query, through bit-sliced signatures.

The index keeps blocks of documents with similar numbers of terms. A block is a matrix of bits: each
document is a row, and each term sets a few columns by its hash, once for every tier of its number of occurrences.
The matrix is stored by columns (slices), so the documents that may hold a term are the
common ones of a few slices. They are never too few. The weights of a query's terms, summed over these
bitmaps, therefore give an upper bound of each document's score. Only documents
whose bound reaches the score of the last one wanted are read again and scored exactly.
"""

from __future__ import annotations

import heapq
import itertools
import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from cartwheel.functions.joins import lookup_join
from cartwheel.llm.licenses import TO_WORDS
from cartwheel.sources.tables import written

#: A term sets its bits again for each of these numbers of occurrences that it reaches.
TIERS = (1, 2, 3, 5, 9, 20)
BITS_PER_TERM, HASHES = 16, 5
#: Documents in a block, and bits in its matrix.
BLOCK_DOCS, BLOCK_BITS = 1024, 1 << 24
#: Queries answered in one pass over the index.
QUERIES = 1000
#: Stands for a null in the index.
NO_ID = -1 << 63
INDEX_TYPE = "ids array<long>, lengths array<int>, most array<int>, n_slices int, slices binary, terms array<struct<term: string, n_docs: int>>"
BLOCK_FIELDS = ("ids", "lengths", "most", "n_slices", "slices")


def term_counts(text: str) -> Counter:
    """How often each term (a run of ASCII letters, digits and all other characters beyond ASCII; A-Z in lower case) occurs."""
    return Counter(text.encode("utf-8").translate(TO_WORDS).split())


def slice_numbers(hashes: np.ndarray, tier: int, n_slices: int) -> np.ndarray:
    """The slices (one row for each hash function) that terms use at a tier."""
    mixed = (hashes + np.uint64(tier)) * np.uint64(0x9E3779B97F4A7C15)
    first, step = mixed >> np.uint64(32), mixed & np.uint64(0xFFFFFFFF) | np.uint64(1)
    return np.array([(first + step * np.uint64(i)) % np.uint64(n_slices) for i in range(HASHES)], np.int64).reshape(HASHES, -1)


@dataclass
class TermTable:
    """The terms of one document: their hashes, how often each occurs, and their number with repeats."""
    doc_id: int
    hashes: np.ndarray
    times: np.ndarray
    length: int


def one_list(values: pa.Array) -> pa.Array:
    """A column of one row that holds all ``values``."""
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)


def signature_block(docs: list[TermTable], numbers: pa.Array) -> pa.RecordBatch:
    """One row of the index; ``numbers`` are the numbers of documents by term that it carries."""
    row = np.repeat(np.arange(len(docs)), [len(d.times) for d in docs])
    term, times = np.concatenate([d.hashes for d in docs]), np.concatenate([d.times for d in docs])
    bits = np.zeros((BITS_PER_TERM * max(8, *[len(d.times) for d in docs]), -(-len(docs) // 8) * 8), bool)
    for tier in TIERS:
        reached = times >= tier
        term, times, row = term[reached], times[reached], row[reached]
        for slices in slice_numbers(term, tier, len(bits)):
            bits[slices, row] = True
    return pa.RecordBatch.from_arrays([
        one_list(pa.array([d.doc_id for d in docs], pa.int64())), one_list(pa.array([d.length for d in docs], pa.int32())),
        one_list(pa.array([int(d.times.max()) for d in docs], pa.int32())), pa.array([len(bits)], pa.int32()),
        pa.array([np.packbits(bits, axis=1).tobytes()], pa.binary()), one_list(numbers)], [*BLOCK_FIELDS, "terms"])


def search_index(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The index of ``docs``, one row for each block. Texts without a term (null and empty ones too) are left out."""
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, having = [], Counter()
            for name, value in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                if counts := term_counts(value.as_py()):
                    having.update(counts.keys())
                    found.append(TermTable(name, np.fromiter(map(xxh3_64_intdigest, counts), np.uint64, len(counts)),
                                           np.fromiter(counts.values(), np.int32, len(counts)), counts.total()))
            numbers = pa.StructArray.from_arrays([pa.array(having.keys(), pa.binary()).cast(pa.string()), pa.array(having.values(), pa.int32())], ["term", "n_docs"])
            having.clear()  # not needed beside the blocks, which take much memory too
            found.sort(key=lambda d: len(d.times))
            start = 0
            for at, after in enumerate([*found[1:], None][:len(found)], 1):
                size = 0 if after is None else len(after.times)
                if after is None or at - start == BLOCK_DOCS or size > max(16, 2 * len(found[start].times)) or (at - start + 8) * BITS_PER_TERM * size > BLOCK_BITS:
                    # The first block of a batch has the numbers for all of it.
                    yield signature_block(found[start:at], numbers[:0] if start else numbers)
                    start = at

    rows = docs.where(F.col(text).isNotNull()).select(F.coalesce(F.col(doc_id).cast("long"), F.lit(NO_ID)).alias("doc_id"), F.col(text).alias("text"))
    return rows.mapInArrow(build, INDEX_TYPE)


@dataclass
class Queries:
    """Queries with the weights of their terms; ``total`` terms in ``n_docs`` documents."""
    terms: list[list[bytes]]
    weights: dict[bytes, int]
    n_docs: int
    total: int

    def length_part(self, n_terms: int) -> int:
        """The part of a term's denominator that grows with a document's length."""
        return 20 * (50 + 50 * n_terms * self.n_docs // self.total)

    def scores(self, listed: list[int], counts: Counter) -> list[int]:
        """The scores for the listed queries of a document with these terms."""
        by_length = self.length_part(counts.total())
        parts = {t: self.weights[t] * (1_000_000_000 * counts[t] // (1000 * counts[t] + by_length)) for t in counts.keys() & self.weights.keys()}
        return [sum(parts[t] for t in self.terms[query] if t in parts) for query in listed]


def best_scores(queries: Queries, most: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Scores each document (``doc_id``, ``text``) for its ``queries``; of each query only the ``most`` best are kept at any time."""
    best: dict[int, list[tuple[int, int]]] = {}
    for batch in batches:
        for doc, text, listed in zip(*map(batch.column, ("doc_id", "text", "queries"))):
            doc, listed = doc.as_py(), listed.as_py()
            for query, score in zip(listed, queries.scores(listed, term_counts(text.as_py()))):
                kept = best.setdefault(query, [])
                if score > 0:
                    (heapq.heappush if len(kept) < most else heapq.heappushpop)(kept, (score, -doc))
    rows = [(query, -doc, score) for query, kept in best.items() for score, doc in kept]
    yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], kind) for i, kind in enumerate((pa.int32(), pa.int64(), pa.int64()))],
                                     ["query", "doc_id", "score"])


def bounds(queries: Queries, lengths: np.ndarray, most: np.ndarray, slices: np.ndarray) -> np.ndarray:
    """An upper bound of the score of every document in a block for every query."""
    terms = list(queries.weights)
    number = {t: i for i, t in enumerate(terms)}
    hashes = np.array([xxh3_64_intdigest(t) for t in terms], np.uint64)
    used = [(np.array([number[t] for t in q], np.int64), np.array([queries.weights[t] for t in q], np.float32)) for q in queries.terms]
    by_length = np.array([queries.length_part(int(n)) for n in lengths], np.float64)
    out, before, held = np.zeros((len(used), len(lengths))), np.zeros(len(lengths)), np.uint8(255)
    for tier, following in zip(TIERS, [*TIERS[1:], None]):
        # What a term adds if it occurs as often as this tier allows.
        times = np.minimum(most, following - 1) if following else most
        reached = np.maximum(before, 1e9 * times / (1000 * times + by_length))
        held = np.bitwise_and.reduce(slices[slice_numbers(hashes, tier, len(slices))], axis=0) & held
        for i, (rows, weights) in enumerate(used):
            holds = np.unpackbits(held[rows], axis=1, count=len(lengths)).astype(np.float32)
            out[i] += (weights @ holds) * (reached - before)
        before = reached
    return out * (1 + 1e-9)


def _best(docs: DataFrame, index: DataFrame, queries: list[tuple[int, str]], most: int, doc_id: str, text: str) -> DataFrame:
    """The highest-scoring documents for up to ``QUERIES`` queries."""
    spark = docs.sparkSession
    terms = [sorted(term_counts(t)) for _, t in queries]
    wanted = spark.createDataFrame([(t.decode("utf-8"),) for t in sorted({t for q in terms for t in q})], "term string")
    n_docs, total = index.agg(F.sum(F.size("ids")), F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b))).first()
    held = index.select(F.inline("terms")).join(F.broadcast(wanted), "term").groupBy("term").agg(F.sum("n_docs").alias("n")).collect()
    weights = {r["term"].encode("utf-8"): math.floor(1000 * math.log((2 * n_docs + 2) / (2 * r["n"] + 1))) for r in held}
    asked = Queries([[t for t in q if t in weights] for q in terms], weights, n_docs or 0, total or 1)

    def bounded(least: np.ndarray, at_most: int | None) -> DataFrame:
        """Documents whose bound reaches ``least``; from each task only the ``at_most`` highest for each query, if given."""
        def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            kept = pd.DataFrame({"query": np.zeros(0, np.int32), "doc_id": np.zeros(0, np.int64), "bound": np.zeros(0)})
            for ids, lengths, often, n_slices, slices in (block for batch in batches for block in zip(*map(batch.column, BLOCK_FIELDS))):
                ids, lengths, often = (column.values.to_numpy() for column in (ids, lengths, often))
                found = bounds(asked, lengths, often.astype(np.float64), np.frombuffer(slices.as_buffer(), np.uint8).reshape(n_slices.as_py(), -1))
                query, doc = np.nonzero((found >= least[:, None]) & (ids != NO_ID))
                rows = pd.DataFrame({"query": query.astype(np.int32), "doc_id": ids[doc], "bound": found[query, doc]})
                if at_most is None:
                    yield pa.RecordBatch.from_pandas(rows, preserve_index=False)
                else:
                    kept = pd.concat([kept, rows]).sort_values("bound", ascending=False).groupby("query").head(at_most)
            yield pa.RecordBatch.from_pandas(kept, preserve_index=False)

        return index.select(*BLOCK_FIELDS).mapInArrow(find, "query int, doc_id long, bound double")

    def exact(pairs: DataFrame) -> DataFrame:
        by_doc = written(pairs.groupBy(F.col("doc_id").alias("wanted_id")).agg(F.collect_set("query").alias("queries")), "documents-to-score")
        texts = docs.where(F.col(text).isNotNull()).select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
        return (lookup_join(texts, by_doc, "doc_id", "wanted_id", "inner").select("doc_id", "text", "queries")
                .mapInArrow(lambda batches: best_scores(asked, most, batches), "query int, doc_id long, score long"))

    def top(rows: DataFrame, by: str, n: int = most) -> DataFrame:
        place = F.row_number().over(Window.partitionBy("query").orderBy(F.col(by).desc(), "doc_id"))
        return rows.withColumn("rank", place).where(F.col("rank") <= n)

    # Whatever documents are scored here, the last place needs at least the score that ranks last among them. Those with the highest bounds come closest.
    first = top(exact(top(bounded(np.ones(len(terms)), 4 * most), "bound", 4 * most)), "score").groupBy("query").agg(F.min("score").alias("score"), F.count("*").alias("n"))
    needed = {r["query"]: r["score"] for r in first.where(F.col("n") == most).collect()}
    result = top(exact(bounded(np.array([needed.get(i, 1) for i in range(len(terms))], float), None)), "score")
    names = spark.createDataFrame([(i, q) for i, (q, _) in enumerate(queries)], "number int, query_id long")
    return result.join(F.broadcast(names), F.col("query") == F.col("number")).select("query_id", "rank", "doc_id", "score")


def ranked_search(docs: DataFrame, queries: DataFrame, most: int = 50, doc_id: str = "doc_id", text: str = "text",
                  query_id: str = "item_id", query_text: str = "text") -> DataFrame:
    """The ``most`` highest-scoring documents for each query: ``query_id``, ``rank`` (from 1), ``doc_id`` and ``score``.

    A document's score adds up, over the query's terms, the term's weight (higher the fewer documents have it) times a share
    that grows with its occurrences and falls with the document's length. Equal scores rank by ``doc_id``;
    documents that score 0 are left out, so a query may have fewer rows or none.

    Null texts have no terms. Documents without an id count in the statistics but are not returned, and rows that repeat an id are
    each ranked. Queries without an id are left out; the terms of rows that repeat one are taken together. Other columns are ignored.
    """
    index = written(search_index(docs, doc_id, text), "search-index")
    asked = (queries.where(F.col(query_id).isNotNull()).groupBy(F.col(query_id).cast("long").alias("id"))
             .agg(F.array_join(F.collect_set(query_text), " ").alias("text")))
    found = None
    rows = asked.toLocalIterator()
    while group := [(r["id"], r["text"]) for r in itertools.islice(rows, QUERIES)]:
        best = _best(docs, index, group, most, doc_id, text)
        found = best if found is None else found.union(best)
    return docs.sparkSession.createDataFrame([], "query_id long, rank int, doc_id long, score long") if found is None else found
