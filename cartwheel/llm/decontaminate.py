"""Passages of benchmark items in training documents, also with some words replaced.

A seed is a hash of the words at fixed places of a short span; the places
between do not count, so a replaced word there does no harm. Seeds of the documents are
joined with those of the benchmark. Around every hit the two texts are laid side by side and
compared word by word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel.sources.tables import written

#: 1 marks the words of a span that count. Any overlap with up to five replaced words agrees with one of these masks somewhere.
MASKS = ("1110100111", "1101011011", "11111001011", "10001110111")
LEAST_WORDS = 12
REPLACED_COSTS = 2
#: About 100 MB in memory. The seeds of a larger benchmark are joined by a shuffle.
MOST_BROADCAST_SEEDS = 3_000_000


#: Letters of scripts that put no blanks between words: Thai and Lao, Myanmar, Khmer, Japanese kana, Chinese characters. Each counts as a word.
UNSPACED = r"[\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3040-\u30FF\u3400-\u4DBF\u4E00-\u9FFF\x{20000}-\x{3FFFF}]"


def word_hashes(text: Column) -> Column:
    """Hashes of the words (letters and digits, any case) of a text; null and empty texts have none."""
    # Each of these letters takes three bytes or more, so most texts need no search for them.
    unspaced = (F.octet_length(text) >= F.length(text) + 2) & text.rlike(UNSPACED)
    spaced = F.when(unspaced, F.regexp_replace(text, f"({UNSPACED})", " $1 ")).otherwise(F.coalesce(text, F.lit("")))
    words = F.filter(F.split(F.lower(spaced), r"[^\p{L}\p{N}]+"), lambda w: w != "")
    return F.transform(words, lambda w: F.xxhash64(w))


def seeds(rows: DataFrame, key: str, words: str) -> DataFrame:
    """``key``, place ``at`` and ``seed`` for each mask and place of the texts. The words themselves stay behind."""
    last = F.size(words) - min(map(len, MASKS))
    by_mask = [F.xxhash64(F.lit(m), *[F.get(words, F.col("at") + i) for i, c in enumerate(mask) if c == "1"]) for m, mask in enumerate(MASKS)]
    return (rows.where(last >= 0).select(key, words, F.explode(F.sequence(F.lit(0), last)).alias("at"))
            .select(key, "at", F.explode(F.array(*by_mask)).alias("seed")))


def best_overlap(doc: Column, item: Column) -> Column:
    """The stretch with the most equal words, less two for each different one: ``first``, ``stop`` and ``score``."""
    start = F.struct(*[F.lit(0).alias(c) for c in ("at", "run", "since", "score", "first", "stop")])

    def step(s: Column, equal: Column) -> Column:
        run = F.greatest(s["run"], F.lit(0)) + F.when(equal, 1).otherwise(-REPLACED_COSTS)
        since = F.when(s["run"] > 0, s["since"]).otherwise(s["at"])
        better = run > s["score"]
        return F.struct((s["at"] + 1).alias("at"), run.alias("run"), since.alias("since"), F.when(better, run).otherwise(s["score"]).alias("score"),
                        F.when(better, since).otherwise(s["first"]).alias("first"), F.when(better, s["at"] + 1).otherwise(s["stop"]).alias("stop"))

    return F.aggregate(F.zip_with(doc, item, lambda a, b: F.coalesce(a == b, F.lit(False))), start, step)


def benchmark_overlaps(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text",
                       item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """Overlaps of documents with benchmark items: ``doc_id``, ``item_id``, ``first_word`` in the document, ``n_words`` and ``same_words``.

    An overlap has at least 12 equal words more than twice its replaced ones. With up to five replaced words it is always found;
    with more, if some part of it agrees with one of the masks, which is nearly always so.
    Shorter items and null texts give none, nor do rows without a ``doc_id``. Each place of a document that overlaps an item has a row; repeated rows count once.
    """
    items = benchmark.select(F.col(item_id).alias("item_id"), word_hashes(F.col(item_text)).alias("item")).distinct()
    wanted = written(seeds(items, "item_id", "item").select("item_id", F.col("at").alias("item_at"), "seed"), "benchmark-seeds")
    if wanted.count() <= MOST_BROADCAST_SEEDS:
        wanted = F.broadcast(wanted)
    texts = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    # Where the item's first word would stand in the document. Only texts with such places are read and hashed again.
    places = written(seeds(texts.select("doc_id", word_hashes(F.col("text")).alias("words")), "doc_id", "words").join(wanted, "seed")
                     .select("doc_id", "item_id", (F.col("at") - F.col("item_at")).alias("shift"))
                     .groupBy("doc_id").agg(F.collect_set(F.struct("item_id", "shift")).alias("places")), "benchmark-hits")
    hits = (texts.join(places, "doc_id").select("doc_id", word_hashes(F.col("text")).alias("words"), "places")
            .select("doc_id", "words", F.inline("places")).join(items, "item_id")
            .select("doc_id", "item_id", "shift",
                    F.slice("words", F.greatest("shift", F.lit(0)) + 1, F.size("item")).alias("part"),
                    F.slice("item", F.greatest(-F.col("shift"), F.lit(0)) + 1, F.size("item")).alias("item")))
    return (hits.select("doc_id", "item_id", "shift", best_overlap(F.col("part"), F.col("item")).alias("o"))
            .where(F.col("o.score") >= LEAST_WORDS)
            .select("doc_id", "item_id", (F.greatest("shift", F.lit(0)) + F.col("o.first")).cast("long").alias("first_word"),
                    (F.col("o.stop") - F.col("o.first")).cast("long").alias("n_words"),
                    ((F.col("o.score") + REPLACED_COSTS * (F.col("o.stop") - F.col("o.first"))) / (1 + REPLACED_COSTS)).cast("long").alias("same_words"))
            .distinct())


def without_benchmark_text(docs: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` less those whose text overlaps a benchmark item, whatever their ``doc_id``. All other rows stay as they are."""
    prints = docs.select(F.xxhash64(text).alias("print"), F.col(text).alias("text"))
    leaks = benchmark_overlaps(prints, benchmark, "print", "text").select(F.col("doc_id").alias("_leak")).distinct()
    return docs.join(leaks, F.xxhash64(docs[text]) == leaks["_leak"], "left_anti")
