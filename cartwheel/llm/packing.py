"""Documents packed into training sequences of a fixed length, with little padding.

Documents longer than a window are first cut into full windows. What is left
of them, and all shorter documents, is placed longest first into the open
window that it fills best.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.llm.tokens import ID_TYPE, by_size, encoder

PIECE_TYPE = "array<struct<doc_id: long, start: long, length: long, doc_tokens: long, offset: long>>"


class OpenWindows:
    """Open windows by the room left in them; a segment tree over the room finds the tightest fit."""

    def __init__(self, window: int):
        self._leaves = 1 << window.bit_length()
        self._count = [0] * (2 * self._leaves)
        self._by_room: list[list[int]] = [[] for _ in range(window + 1)]

    def _add(self, room: int, by: int) -> None:
        node = room + self._leaves
        while node:
            self._count[node] += by
            node >>= 1

    def put(self, number: int, room: int) -> None:
        if room:
            self._by_room[room].append(number)
            self._add(room, 1)

    def take(self, length: int) -> tuple[int, int] | None:
        """Removes the window with the least room that still holds ``length``: its number and room."""
        count, node = self._count, length + self._leaves
        if not count[node]:
            while node > 1 and (node & 1 or not count[node + 1]):  # up, to where a branch with more room has a window
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self._leaves:
                node = 2 * node if count[2 * node] else 2 * node + 1
        room = node - self._leaves
        self._add(room, -1)
        return self._by_room[room].pop(), room


def best_fit(lengths: list[int], window: int) -> tuple[list[tuple[int, int]], int]:
    """The window number and offset of every length, placed longest first, and the number of windows."""
    windows, used = OpenWindows(window), 0
    places: list[tuple[int, int]] = [(0, 0)] * len(lengths)
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        number, room = windows.take(lengths[i]) or (used, window)
        used = max(used, number + 1)
        places[i] = number, window - room
        windows.put(number, room - lengths[i])
    return places, used


def pack_group(docs: list[tuple[int, np.ndarray]], window: int) -> list[tuple[list[dict], bytes]]:
    """Sequences of a group of documents: their pieces and ids."""
    out, rest = [], []
    for doc_id, ids in docs:
        for start in range(0, len(ids), window):
            piece = {"doc_id": doc_id, "start": start, "length": min(window, len(ids) - start), "doc_tokens": len(ids), "offset": 0}
            if piece["length"] == window:
                out.append(([piece], ids[start:start + window].tobytes()))
            else:
                rest.append((piece, ids[start:]))
    places, used = best_fit([p["length"] for p, _ in rest], window)
    sequences: list[list] = [[] for _ in range(used)]
    for (piece, ids), (number, offset) in zip(rest, places):
        sequences[number].append((offset, piece, ids))
    for parts in sequences:
        parts.sort(key=lambda x: x[0])
        out.append(([p | {"offset": offset} for offset, p, _ in parts], b"".join(ids.tobytes() for _, _, ids in parts)))
    return out


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int, window: int = 2048, doc_id: str = "doc_id", text: str = "text",
                   group_ids: int = 6_000_000) -> DataFrame:
    """Sequences of at most ``window`` ids: ``sequence_id``, ``n_ids``, ``ids`` (little-endian unsigned 32-bit) and ``pieces``.

    Every document is followed by ``end_id``; a null or empty text is that id
    alone. A piece names its document, the ids of the document before it, its length, the document's length and its offset in the sequence.
    Each task packs what it reads, in groups of about ``group_ids`` ids, so nothing is shuffled and
    each group leaves at most about one window part-filled. Repeated rows are packed each time; other columns are ignored.
    """
    def pack(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode, end = encoder(tokenizer).encode, np.array([end_id], ID_TYPE).tobytes()
        number = TaskContext.get().partitionId() << 36
        group, held = [], 0

        def packed() -> pd.DataFrame:
            done = pack_group(group, window)
            return pd.DataFrame({"sequence_id": np.arange(number, number + len(done)), "n_ids": [len(x[1]) // 4 for x in done],
                                 "ids": [x[1] for x in done], "pieces": [x[0] for x in done]})

        for frame in frames:
            keys, texts = frame["doc_id"].astype("object").where(frame["doc_id"].notna(), None).tolist(), frame["text"].fillna("").tolist()
            for s in by_size(texts):
                for key, ids in zip(keys[s], encode(texts[s])):
                    group.append((key, np.frombuffer(ids + end, ID_TYPE)))
                    held += len(group[-1][1])
                if held >= group_ids:
                    yield packed()
                    number, group, held = number + held, [], 0
        if group:
            yield packed()

    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    return rows.mapInPandas(pack, f"sequence_id long, n_ids long, ids binary, pieces {PIECE_TYPE}")


def packed_pieces(sequences: DataFrame) -> DataFrame:
    """One row for each piece of the packed sequences, with its own ``ids``."""
    return (sequences.select("sequence_id", F.col("ids").alias("all_ids"), F.inline("pieces"))
            .withColumn("ids", F.expr("substring(all_ids, cast(offset * 4 + 1 as int), cast(length * 4 as int))")).drop("all_ids"))
