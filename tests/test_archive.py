"""Archiving merged batch files, on files made up for the test."""

import datetime as dt
import gzip
import json
import os

from cartwheel.plans.archive import archive_batches, files_by_area
from cartwheel.plans.hourly import ensure_tables
from cartwheel.sources.store import TableStore

NOW = dt.datetime(2025, 4, 1)


def _land(root, name, *carts):
    path = os.path.join(root, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as out:
        json.dump([{"cart_id": c, "user_id": u, "event_timestamp": t} for c, u, t in carts], out)


def test_merged_files_move_once_and_others_stay(spark, tmp_path):
    landing, archive = str(tmp_path / "landing zone"), str(tmp_path / "archive")
    os.makedirs(archive)
    store = TableStore(spark, str(tmp_path / "store"))
    ensure_tables(store, NOW)
    name = "a/2025/enriched_carts_20250301_000000.json"
    _land(landing, name, (1, 10, "2025-03-02T00:00:00"), (None, 5, None))
    _land(landing, "b/2025/enriched_carts_20250301_000000.json", (2, 20, "2025-03-01T00:00:00"))
    _land(landing, "a/2025/data.json", (3, 30, "2025-03-01T00:00:00"))

    def users():
        return {r["cart_id"]: r["user_id"] for r in store.read("main_cart_events").collect()}

    assert archive_batches(spark, landing, archive, store, NOW) == 2
    assert users() == {1: 10, 2: 20}
    assert {tuple(r) for r in files_by_area(spark, landing=landing, archive=archive).collect()} == {
        (name, "archive", 2), (name.replace("a/", "b/"), "archive", 1), ("a/2025/data.json", "landing", 1)}
    assert archive_batches(spark, landing, archive, store, NOW) == 0

    # A batch landed again under its old name, with an older version of cart 1: both files stay.
    _land(landing, name, (1, 99, "2025-03-01T00:00:00"), (4, 40, "2025-03-01T00:00:00"))
    assert archive_batches(spark, landing, archive, store, NOW) == 1
    assert users() == {1: 10, 2: 20, 4: 40}
    assert len(os.listdir(tmp_path / "archive" / "a" / "2025")) >= 2


def test_compressed_files_are_merged_and_keep_their_names(spark, tmp_path):
    landing, archive, name = str(tmp_path / "landing"), str(tmp_path / "archive"), "a/enriched_carts_20250301_000000.json"
    os.makedirs(archive)
    store = TableStore(spark, str(tmp_path / "store"))
    ensure_tables(store, NOW)
    for cart in (1, 2):
        os.makedirs(f"{landing}/a", exist_ok=True)
        with gzip.open(f"{landing}/{name}.gz", "wt") as out:
            json.dump([{"cart_id": cart, "user_id": 7, "event_timestamp": "2025-03-01T00:00:00"}], out)
        assert archive_batches(spark, landing, archive, store, NOW) == 1
    assert {r["cart_id"] for r in store.read("main_cart_events").collect()} == {1, 2}
    assert {tuple(r) for r in files_by_area(spark, archive=archive).collect()} == {
        (name, "archive", 1), ("a/enriched_carts_20250301_000000-again1.json", "archive", 1)}
