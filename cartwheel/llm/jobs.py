"""Table-level entry points: each takes a Spark session and the folder holding the tables.

They read ``documents`` (and ``benchmark``) whole. Tokenizer files come from the
folder in ``TOKENIZER_DIR``. Jobs that write do so in new folders under the session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.llm.decontaminate import benchmark_overlaps
from cartwheel.llm.filter_audit import filter_audit
from cartwheel.llm.language import fit_languages, predict_languages
from cartwheel.llm.licenses import license_notices
from cartwheel.llm.line_chunks import without_repeated_passages
from cartwheel.llm.packing import pack_documents, packed_pieces
from cartwheel.llm.ranked_search import ranked_search
from cartwheel.llm.repeated_strings import without_repeated_strings
from cartwheel.llm.simhash import near_duplicates
from cartwheel.llm.token_store import read_documents, write_token_store
from cartwheel.session import work_folder
from cartwheel.sources.tables import read_table

END_ID = 1


def word_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones; the rest is held out to measure accuracy."""
    docs = read_table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    found = predict_languages(docs, fit_languages(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "spans")


def stored_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Length and checksum of every document's token ids, as looked up by key in a newly written token store."""
    docs, store = read_table(spark, folder, "documents"), work_folder(spark, "token-store")
    write_token_store(docs, store, word_tokenizer(), END_ID)
    return read_documents(spark, store, docs).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of a document stands in the packed training sequences of 2048 tokens."""
    pieces = packed_pieces(pack_documents(read_table(spark, folder, "documents"), word_tokenizer(), END_ID))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices of every document: exact wordings, and labels that also count misspelt ones."""
    exact = F.filter("notices", lambda m: m["errors"] == 0)
    labels = lambda found: F.array_join(F.array_sort(F.array_distinct(F.transform(found, lambda m: m["label"]))), ",")
    likeness = F.transform("notices", lambda m: 1 - m["errors"] / F.length(m["found"]))
    return license_notices(read_table(spark, folder, "documents")).select(
        "doc_id", "n_words", F.size(exact).cast("long").alias("n_base"),
        F.array_min(F.transform(exact, lambda m: m["first_word"])).alias("first_word"),
        F.array_max(F.transform(exact, lambda m: m["first_word"])).alias("last_word"),
        labels(exact).alias("base_labels"), labels(F.col("notices")).alias("labels"),
        F.coalesce(F.array_max(likeness), F.lit(0.0)).alias("score"), "notices")


def document_families(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicates(read_table(spark, folder, "documents"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of benchmark items in the documents."""
    return benchmark_overlaps(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text without passages of several lines, or of a single long one, that an earlier document has."""
    return without_repeated_passages(read_table(spark, folder, "documents"), removed_lines="removed_lines").select("doc_id", "text", "removed_lines")


def filter_order_audit(spark: SparkSession, folder: str) -> DataFrame:
    """What five text filters keep, remove and lose in each language, step by step, for every order of them."""
    return filter_audit(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def documents_like_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents that share most with each benchmark item, best first."""
    found = ranked_search(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.withColumnRenamed("query_id", "item_id")


def documents_without_repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document goes when all strings of 200 bytes that occur more than once are removed, and a checksum of the rest."""
    found = without_repeated_strings(read_table(spark, folder, "documents"))
    n_removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, r: n + r["stop"] - r["start"])
    return found.select("doc_id", "n_bytes", n_removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
