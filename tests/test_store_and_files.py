"""Table store publishing, batch files and feed documents."""

import datetime as dt
import json
import os
from decimal import Decimal as D

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cartwheel.operators.checks import batch_time
from cartwheel.plans import hourly
from cartwheel.schemas import EVENT, EVENT_COLUMNS, TABLES
from cartwheel.session import work_folder
from cartwheel.sources.envelopes import read_entities
from cartwheel.sources.landing import array_lines, read_cart_files, typed_events, write_cart_batch
from cartwheel.sources.store import ConcurrentWriteError, TableStore
from cartwheel.sources.tables import read_table

NOW = dt.datetime(2025, 4, 1)


def test_ensure_tables_is_idempotent_and_adds_columns_without_rewrite(spark, sf001):
    root = work_folder(spark, "setup-test")
    read_table(spark, sf001, "main_cart_events").drop("first_loaded_at", "last_updated_at") \
        .write.parquet(f"{root}/main_cart_events")
    store = TableStore(spark, root)
    hourly.ensure_tables(store, NOW)
    first = store.snapshot()
    hourly.ensure_tables(store, NOW)
    assert store.snapshot()["version"] == first["version"]
    assert set(first["tables"]) == set(TABLES)
    assert first["tables"]["main_cart_events"]["paths"] == [f"{root}/main_cart_events"]
    main = store.read("main_cart_events")
    assert len(main.columns) == 21
    stamps = main.select("first_loaded_at", "last_updated_at").distinct().collect()
    assert [tuple(r) for r in stamps] == [(NOW, NOW)]
    assert main.count() == read_table(spark, sf001, "main_cart_events").count()


def test_publish_conflict_and_failed_refresh_leave_tables(spark, sf001):
    store = TableStore(spark, work_folder(spark, "publish-test"))
    store.adopt({"main_cart_events": f"{sf001}/main_cart_events.parquet"})
    base = store.snapshot()
    store.publish({"x": {"paths": [], "defaults": {}}}, base=base)
    with pytest.raises(ConcurrentWriteError):
        store.publish({"y": {"paths": [], "defaults": {}}}, base=base)
    before = store.snapshot()
    broken = TableStore(spark, store.root)
    broken.read = lambda name, snapshot=None: (_ for _ in ()).throw(RuntimeError("disk gone"))
    with pytest.raises(RuntimeError):
        hourly.refresh_step(broken, NOW)
    assert store.snapshot() == before


def test_batch_round_trip_keeps_microseconds_nulls_and_repeats(spark):
    rows = [
        (1, 7, 2, 3, D("10.05"), 3, D("3.35"), "Ann Lee", 30.5, "female", "Mobile", 4,
         dt.datetime(2025, 3, 1, 1, 2, 3, 456789), True, "Just browsing", "Small", "tops", D("0.00"), D("10.05")),
        (None,) * 19,
    ]
    df = spark.createDataFrame(rows + rows[:1], EVENT)
    landing = work_folder(spark, "batch-test")
    folder = write_cart_batch(df.repartition(3), landing, NOW)
    names = sorted(os.listdir(folder.replace("file:", "")))
    parts = [n for n in names if n.endswith(".json")]
    assert parts and all(n.startswith("enriched_carts_20250401_000000") for n in parts)
    for n in parts:
        json.load(open(os.path.join(folder, n)))
    back = read_cart_files(spark, landing)
    assert back.exceptAll(df).count() == 0 and df.exceptAll(back).count() == 0
    again = write_cart_batch(df.limit(1), landing, NOW)
    assert again == folder
    assert read_cart_files(spark, landing).count() == 1


def test_loader_skips_names_and_maps_fields(spark):
    landing = work_folder(spark, "loader-test")
    nested = f"{landing}/a/b"
    os.makedirs(nested)
    # Made-up batch records: one with a missing field and an extra one.
    good = [{"cart_id": 5, "user_id": 1, "cart_value": 12.3, "event_timestamp": "2025-03-02T10:00:00",
             "extra_field": "x"}]
    for name, body in [("enriched_carts_20250302_100000.json", good), ("data.json", good),
                       ("enriched_carts_20250302_100000.json.tmp", good), ("enriched_carts_empty.json", [])]:
        with open(os.path.join(nested, name), "w") as fh:
            json.dump(body, fh, indent=2)
    got = read_cart_files(spark, landing).collect()
    assert len(got) == 1
    r = got[0]
    assert r["cart_id"] == 5 and r["cart_value"] == D("12.30") and r["abandoned"] is None
    assert r["event_timestamp"] == dt.datetime(2025, 3, 2, 10)
    assert "extra_field" not in r.asDict()


def test_feed_documents_unwrap(spark, sf001):
    folder = work_folder(spark, "feed-test")
    os.makedirs(folder)
    # Made-up feed responses: two pages and one without the key.
    docs = [{"carts": [{"id": 1, "userId": 2, "products": [{"id": 9, "quantity": None}], "totalProducts": 1,
                        "totalQuantity": 0}], "total": 2, "skip": 0, "limit": 1},
            {"carts": [{"id": 3, "userId": None, "products": [], "totalProducts": 0, "totalQuantity": 0}],
             "total": 2, "skip": 1, "limit": 1},
            {"total": 0}]
    for i, d in enumerate(docs):
        with open(os.path.join(folder, f"page{i}.json"), "w") as fh:
            json.dump(d, fh, indent=2)
    rows = sorted(read_entities(spark, folder, "carts").collect(), key=lambda r: r["id"])
    assert [r["id"] for r in rows] == [1, 3]
    assert rows[0]["products"][0]["quantity"] is None and rows[1]["products"] == []


def test_typed_events_fills_absent_fields(spark):
    df = spark.createDataFrame([(1, "x")], "cart_id long, noise string")
    out = typed_events(df)
    assert out.columns == EVENT_COLUMNS and out.first()["cart_value"] is None


def test_files_hold_a_bounded_number_of_records(spark):
    landing = work_folder(spark, "bounded-batch")
    df = typed_events(spark.range(25).select(F.col("id").alias("cart_id"))).repartition(2)
    folder = write_cart_batch(df, landing, NOW, records_per_file=4)
    sizes = read_cart_files(spark, folder).groupBy(F.input_file_name()).count().collect()
    assert sum(r["count"] for r in sizes) == 25 and max(r["count"] for r in sizes) == 4


def test_impossible_batch_times_are_null(spark):
    names = spark.createDataFrame([("a/enriched_carts_20251399_256199.json",), ("a/enriched_carts_20250305_060837.json",), ("data.json",)], "f string")
    assert [r[0] for r in names.select(batch_time("f")).collect()] == [None, dt.datetime(2025, 3, 5, 6, 8, 37), None]


def test_only_one_of_two_writers_gets_a_version(spark):
    root = work_folder(spark, "two-writers")
    one, other = TableStore(spark, root), TableStore(spark, root)
    base = one.snapshot()
    one.publish({}, {"writer": "one"}, base)
    with pytest.raises(ConcurrentWriteError):
        other.publish({}, {"writer": "other"}, base)
    assert one.mark("writer") == "one"


def test_tables_are_stored_compactly(spark):
    store = TableStore(spark, work_folder(spark, "compact"))
    for name in ("cart_events", "main_cart_events"):
        path = store.write_folder(name, spark.createDataFrame([(1,)], "cart_id long").select(*[F.lit(None).alias(f.name) if f.name != "cart_id" else "cart_id" for f in TABLES[name]]))
        files = [p for p in store.fs.list_files(path) if p.endswith(".parquet")]
        assert files and all(".zstd." in p for p in files)


def test_main_table_gets_more_buckets_when_it_has_grown(spark, sf001, monkeypatch):
    store = TableStore(spark, work_folder(spark, "buckets"))
    main = spark.read.parquet(f"{sf001}/main_cart_events.parquet")
    store.replace({"main_cart_events": main})
    before = store.snapshot()["tables"]["main_cart_events"]["bucket"]["buckets"]
    store.replace({"main_cart_events": store.read("main_cart_events")})
    assert store.snapshot()["tables"]["main_cart_events"]["bucket"]["buckets"] == before
    monkeypatch.setattr("cartwheel.sources.store.BUCKET_BYTES", 10_000)
    store.replace({"main_cart_events": store.read("main_cart_events")})
    assert store.snapshot()["tables"]["main_cart_events"]["bucket"]["buckets"] > 2 * before
    assert store.read("main_cart_events").count() == main.count()


def test_a_growing_main_table_keeps_one_file_per_bucket(spark, sf001, tmp_path, monkeypatch):
    from cartwheel.plans.hourly import upsert_step
    from cartwheel.sources import store as stores
    monkeypatch.setattr(stores, "BUCKET_BYTES", 20_000)
    store = TableStore(spark, str(tmp_path / "growing"))
    store.adopt({"main_cart_events": f"{sf001}/main_cart_events.parquet"})
    main, counts = spark.read.parquet(f"{sf001}/main_cart_events.parquet"), []
    for shift in range(1, 4):
        upsert_step(store, dt.datetime(2025, 4, shift), staging=main.withColumn("cart_id", F.col("cart_id") + 10**9 * min(shift, 2)))
        entry = store.snapshot()["tables"]["main_cart_events"]
        files = [p for p in store.fs.list_files(entry["paths"][0]) if p.endswith(".parquet")]
        counts.append(entry["bucket"]["buckets"])
        assert len(files) <= counts[-1]
    assert counts[0] < counts[1] == counts[2]


def test_records_are_written_one_by_one(spark):
    df = spark.range(9).select(F.col("id").alias("cart_id")).coalesce(1)
    folder = write_cart_batch(df, work_folder(spark, "streamed-batch"), NOW, records_per_file=4).replace("file:", "")
    files = [open(os.path.join(folder, n)).read() for n in sorted(os.listdir(folder)) if n.endswith(".json")]
    assert [[r["cart_id"] for r in json.loads(text)] for text in files] == [[0, 1, 2, 3], [4, 5, 6, 7], [8]]
    assert [len(text.splitlines()) for text in files] == [4, 4, 1]


def test_a_batch_is_written_in_one_job(spark):
    events = spark.range(30).select(F.col("id").alias("cart_id")).repartition(3).localCheckpoint()
    spark.sparkContext.setJobGroup("one-batch", "write a batch")
    try:
        write_cart_batch(events, work_folder(spark, "one-job-batch"), NOW)
        assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("one-batch")) == 1
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)


@pytest.mark.parametrize("sizes", [(3, 0, 3, 1), (4, 4), (9,), (1,), (0,), ()])
def test_arrays_end_where_files_end_whatever_the_batches(sizes):
    batches = [pa.RecordBatch.from_arrays([pa.array([str(n)] * n, pa.string())], ["value"]) for n in sizes]
    lines = [line for batch in array_lines(4)(iter(batches)) for line in batch.column(0).to_pylist()]
    files = [json.loads("".join(lines[i:i + 4])) for i in range(0, len(lines), 4)]
    assert [record for file in files for record in file] == [n for n in sizes for _ in range(n)]
