import random

from pyspark.sql import functions as F

import corpus_pipeline
from cartwheel.session import work_folder


def test_stages_on_odd_rows(spark, make_docs, odd_rows):
    rng = random.Random(9)
    item = " ".join(rng.choice(["sun", "moon", "star", "sky"]) + str(rng.randrange(99)) for _ in range(20))
    docs = make_docs([*odd_rows, (30, f"Some words before. {item}"), (31, "Clean text that nothing else has, with a few words more.")])
    tables = work_folder(spark, "test-tables")
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{tables}/benchmark.parquet")
    kept = {}
    for name, stage in corpus_pipeline.STAGES:
        out = stage(spark, docs, tables)
        if name != "packing":
            assert set(out.columns) == set(docs.columns)
            folder = work_folder(spark, "test-stage")
            out.write.parquet(folder)
            docs = spark.read.parquet(folder)
            kept[name] = {r["doc_id"] for r in docs.collect()}
        else:
            assert {p["doc_id"] for r in out.collect() for p in r["pieces"]} == kept["decontamination"]
    assert kept["language"] == {4, 5, 6, None, 8, 30, 31}
    assert 31 in kept["near_dedup"] and 30 in kept["near_dedup"] and 30 not in kept["decontamination"] and 31 in kept["decontamination"]


def test_documents_without_labels_stay(spark, make_docs, odd_rows):
    docs = make_docs([*odd_rows, (None, "?! 5"), (8, "...")]).withColumn("lang", F.lit(None).cast("string"))
    for labelled in (docs, docs.withColumn("lang", F.lit("en"))):
        kept = corpus_pipeline.known_language(spark, labelled, "").collect()
        assert sorted((r["doc_id"] or 0, r["text"]) for r in kept) == sorted((d or 0, t) for d, t in odd_rows if d not in (1, 2, 3, 7))


def test_one_row_of_each_family_stays_whatever_its_id(spark, make_docs):
    rng = random.Random(11)
    texts = [" ".join(rng.choice("abcdefgh") + str(rng.randrange(10_000)) for _ in range(40)) for _ in range(6)]
    rows = [(None, texts[0]), (None, texts[1]), (None, texts[1]), (7, texts[2]), (7, texts[2]), (7, texts[3]),
            (None, texts[4]), (9, texts[4]), (8, texts[4]), (10, texts[5])]
    docs = make_docs(rows)
    kept = corpus_pipeline.one_of_each_family(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted((r["text"], r["doc_id"]) for r in kept.collect()) == sorted(zip(texts, [None, None, 7, 7, 8, 10]))


def test_pipeline_on_empty_tables(spark, make_docs):
    tables = work_folder(spark, "test-tables")
    make_docs([]).write.parquet(f"{tables}/documents.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{tables}/benchmark.parquet")
    assert corpus_pipeline.run(spark, tables).count() == 0
