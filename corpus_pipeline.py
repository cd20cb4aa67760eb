"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept and the folder with the
tables, and its result is written before the next stage reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.llm.decontaminate import without_benchmark_text
from cartwheel.llm.jobs import END_ID, word_tokenizer
from cartwheel.llm.language import UNDETERMINED, fit_languages, language_of
from cartwheel.llm.line_chunks import without_repeated_passages
from cartwheel.llm.packing import pack_documents
from cartwheel.llm.simhash import near_duplicates
from cartwheel.sources.tables import read_table, written


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leaves out documents whose language cannot be told, those without text or without a letter, and fills in ``lang`` where it is missing.

    Where no document has a label there is no language to learn, and every text with a letter stays.
    """
    model = fit_languages(docs)
    if not model.langs:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    known = docs.withColumn("_language", language_of(F.col("text"), model)).where(F.col("_language") != UNDETERMINED)
    return known.withColumn("lang", F.coalesce("lang", "_language")).drop("_language")


def new_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Takes repeated passages of several lines, or of a single long one, out of the texts; ``n_chars`` follows the new text."""
    return without_repeated_passages(docs).withColumn("n_chars", F.length("text").cast("long"))


def one_of_each_family(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each near-duplicate group: that with the smallest id, or any if none has an id.

    Rows are numbered first, as ids can be null or repeated. The numbered table is written, so that every step sees the same numbers.
    """
    rows = written(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered-documents")
    groups = near_duplicates(rows, doc_id="_row").select(F.col("doc_id").alias("_member"), "component_id")
    rank = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", F.xxhash64("text").alias("print"), "_row")
    ranked = rows.select(F.col("_row").alias("_ranked"), rank.alias("_rank"))
    kept = (ranked.join(groups, ranked["_ranked"] == groups["_member"]).groupBy("component_id").agg(F.min("_rank").alias("_first"))
            .select(F.col("_first._row").alias("_kept")))
    return rows.join(kept, rows["_row"] == kept["_kept"], "left_semi").drop("_row")


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leaves out documents that hold a passage of a benchmark item."""
    return without_benchmark_text(docs, read_table(spark, sf_dir, "benchmark"))


def training_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Packs what is left into sequences of at most 2048 token ids."""
    return pack_documents(docs, word_tokenizer(), END_ID)


STAGES = [
    ("language", known_language),
    ("line_dedup", new_passages),
    ("near_dedup", one_of_each_family),
    ("decontamination", without_benchmarks),
    ("packing", training_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to ``documents``; every stage's result is a table in the shared folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name)
    return docs
