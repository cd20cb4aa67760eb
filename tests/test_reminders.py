"""Reminders of abandoned carts, from batch files made up for the test."""

import json
import os

import pytest

from cartwheel.sources.store import TableStore
from cartwheel.streaming.reminders import due_reminders, reminder_stream

FILES = {
    "a": [(1, 10, "2025-03-01T00:00:00", True, 5.0), (2, 20, "2025-03-01T10:00:00", True, 7.0), (3, 30, "2025-03-01T00:00:00", True, 1.0)],
    "b": [(1, 10, "2025-03-02T00:00:00", False, 0.0), (2, 20, "2025-03-02T10:00:01", False, 0.0), (None, 9, "2025-03-01T00:00:00", True, 1.0)],
    # Cart 3 twice at one time: the row with the larger user stands. Cart 4 is not due yet.
    "c": [(3, 31, "2025-03-01T00:00:00", True, 2.0), (4, 40, "2025-03-02T12:00:00", True, 9.0), (3, 30, "2025-03-01T00:00:00", True, 1.0), (5, 50, None, True, 1.0)],
}
DUE = {(2, "2025-03-01 10:00:00", "2025-03-02 10:00:00", 20, 7.0), (3, "2025-03-01 00:00:00", "2025-03-02 00:00:00", 31, 2.0)}


def land(folder, name):
    os.makedirs(folder, exist_ok=True)
    fields = ("cart_id", "user_id", "event_timestamp", "abandoned", "potential_revenue")
    with open(f"{folder}/enriched_carts_{name}.json", "w") as out:
        json.dump([dict(zip(fields, row)) for row in FILES[name]], out)


def listed(store):
    return {(r["cart_id"], str(r["left_at"]), str(r["due_at"]), r["user_id"], float(r["potential_revenue"])) for r in due_reminders(store).collect()}


@pytest.mark.parametrize("order", ["abc", "cab", "bca"])
def test_any_file_order_and_restarts_give_the_same_reminders(spark, tmp_path, order):
    store = TableStore(spark, str(tmp_path / "store"))
    for name in order:  # each call stops and starts the stream again
        land(tmp_path / "landing", name)
        reminder_stream(spark, str(tmp_path / "landing"), store, str(tmp_path / "checkpoint"))
    assert listed(store) == DUE
    # A new checkpoint reads all files again.
    reminder_stream(spark, str(tmp_path / "landing"), store, str(tmp_path / "other-checkpoint"), max_files_per_trigger=1)
    assert listed(store) == DUE


def test_late_activity_takes_a_reminder_back(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "store"))
    land(tmp_path / "landing", "a")
    reminder_stream(spark, str(tmp_path / "landing"), store, str(tmp_path / "checkpoint"), quiet_hours=5)
    assert {r[0] for r in listed(store)} == {1, 3}
    with open(tmp_path / "landing" / "enriched_carts_late.json", "w") as out:
        json.dump([{"cart_id": 1, "event_timestamp": "2025-03-01T04:00:00", "abandoned": False}], out)
    reminder_stream(spark, str(tmp_path / "landing"), store, str(tmp_path / "checkpoint"), quiet_hours=5)
    assert {r[0] for r in listed(store)} == {3}
