"""The ingest stream on made-up batch files: restarts apply each file once and the guard ignores file order."""

import datetime as dt
import inspect
import os
import tempfile
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from cartwheel.operators.merge import guarded_upsert, latest_per_cart
from cartwheel.schemas import EVENT, EVENT_COLUMNS, MAIN
from cartwheel.session import work_folder
from cartwheel.sources.landing import read_cart_files, write_cart_batch
from cartwheel.sources.store import TableStore
from cartwheel.streaming.file_summaries import file_summary_stream
from cartwheel.streaming.hourly_abandonment import hourly_abandonment_stream
from cartwheel.streaming.ingest import ingest_stream

T0 = dt.datetime(2025, 3, 1)


def _event(cart, hour, minutes):
    return (cart, 1, 1, 1, D("5.00"), 1, D("5.00"), "A B", None, None, "Mobile", minutes,
            None if hour is None else T0 + dt.timedelta(hours=hour), False, None, "Small", "tops", D("5.00"),
            D("0.00"))


def test_ingest_restart_matches_one_guarded_merge(spark):
    # Made-up versions of three carts spread over three hourly batches that arrive newest first.
    batches = [
        [_event(1, 5, 1), _event(2, None, 2)],
        [_event(1, 3, 9), _event(3, 1, 4), _event(3, 1, 4)],
        [_event(2, 2, 7), _event(1, 5, 0), _event(None, 1, 1)],
    ]
    stored = spark.createDataFrame([_event(1, 4, 3) + (T0, T0), _event(9, 1, 1) + (T0, T0)], MAIN)
    root = work_folder(spark, "stream-test")
    store = TableStore(spark, f"{root}/store")
    stored.write.parquet(f"{root}/main")
    store.adopt({"main_cart_events": f"{root}/main"})
    landing, checkpoint = f"{root}/landing", f"{root}/checkpoint"
    frames = [spark.createDataFrame(b, EVENT) for b in batches]
    write_cart_batch(frames[2], landing, dt.datetime(2025, 3, 3))
    write_cart_batch(frames[0], landing, dt.datetime(2025, 3, 1))
    ingest_stream(spark, landing, store, checkpoint, max_files_per_trigger=1, refresh=False)
    version = store.snapshot()["version"]
    ingest_stream(spark, landing, store, checkpoint, max_files_per_trigger=1, refresh=False)
    assert store.snapshot()["version"] == version
    write_cart_batch(frames[1], landing, dt.datetime(2025, 3, 2))
    ingest_stream(spark, landing, store, checkpoint, max_files_per_trigger=1)
    everything = frames[0].unionByName(frames[1]).unionByName(frames[2])
    expected = guarded_upsert(stored, latest_per_cart(everything), dt.datetime(2025, 4, 1))
    final = store.read("main_cart_events")
    assert sorted(tuple(r) for r in final.select(*EVENT_COLUMNS).collect()) == \
        sorted(tuple(r) for r in expected.select(*EVENT_COLUMNS).collect())
    first = {r["cart_id"]: r["first_loaded_at"] for r in final.collect()}
    assert first[1] == T0 and first[9] == T0
    assert final.filter(F.col("last_updated_at") < F.col("first_loaded_at")).count() == 0
    assert store.has("Daily_Summary") and store.read("pipeline_run_log").count() >= 4


def _ingested(spark, landing, root, checkpoint):
    store = TableStore(spark, f"{root}/ingest-store")
    if not store.has("main_cart_events"):
        store.replace({"main_cart_events": spark.createDataFrame([], MAIN)})
    ingest_stream(spark, landing, store, checkpoint, refresh=False)
    return sorted((r["cart_id"], r["session_duration_minutes"]) for r in store.read("main_cart_events").collect())


def _hours(spark, landing, root, checkpoint):
    store = TableStore(spark, f"{root}/hours-store")
    hourly_abandonment_stream(spark, landing, store, checkpoint)
    return sorted((r["event_hour"], r["events"]) for r in store.read("hourly_abandonment").collect())


def _summaries(spark, landing, root, checkpoint):
    store = TableStore(spark, f"{root}/files-store")
    file_summary_stream(spark, landing, store, checkpoint)
    found = store.read("batch_file_summaries").collect()
    assert len({r["source_file"] for r in found}) == len(found)
    assert all(r["source_file"].startswith("batch_2025030") for r in found)
    return sorted(r["total_rows"] for r in found)


@pytest.mark.parametrize("read, first, second, third", [
    (_ingested, [(1, 5)], [(1, 5), (2, 6)], [(1, 5), (2, 6), (3, 7)]),
    (_hours, [(1, 1)], [(1, 1), (2, 1)], [(1, 1), (2, 1), (3, 1)]),
    (_summaries, [1], [1, 1], [1, 1, 1]),
])
def test_streams_read_every_file(spark, read, first, second, third):
    # Made-up carts; the landing path has a space in it.
    root = tempfile.mkdtemp(prefix="cartwheel streams-", dir="/tmp")
    landing = f"{root}/landed files"
    land = lambda day, *carts: write_cart_batch(spark.createDataFrame([_event(c, c, c + 4) for c in carts], EVENT), landing, dt.datetime(2025, 3, day))
    land(1, 1)
    assert read(spark, landing, root, f"{root}/one") == first
    old = land(2, 2)
    for name in os.listdir(old):  # landed late, with the time at which it was made weeks before
        os.utime(f"{old}/{name}", (1_000_000_000, 1_000_000_000))
    assert read(spark, landing, root, f"{root}/one") == second
    land(3, 3)
    assert read(spark, landing, root, f"{root}/two") == third  # a new checkpoint numbers its batches from 0 again


def test_a_batch_landed_again_reaches_main(spark):
    # Made-up carts: the second writing of the batch adds the cart that the first one lacked.
    root = tempfile.mkdtemp(prefix="cartwheel-again-", dir="/tmp")
    landing, stamp = f"{root}/landing", dt.datetime(2025, 3, 1)
    write_cart_batch(spark.createDataFrame([_event(1, 1, 5)], EVENT), landing, stamp)
    assert _ingested(spark, landing, root, f"{root}/one") == [(1, 5)]
    write_cart_batch(spark.createDataFrame([_event(1, 1, 5), _event(2, 2, 6)], EVENT), landing, stamp)
    assert _ingested(spark, landing, root, f"{root}/one") == [(1, 5), (2, 6)]
    assert read_cart_files(spark, landing).count() == 2


def test_a_backlog_is_merged_in_one_step():
    assert inspect.signature(ingest_stream).parameters["max_files_per_trigger"].default is None
