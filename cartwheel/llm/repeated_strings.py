"""Removal of byte strings that occur more than once, wherever they stand.

Strings of ``length`` bytes are compared by their suffixes, as in a suffix array over the whole
corpus, but no task ever holds the corpus. A rule that looks only at a string's own bytes picks
one place in it; the *core* that starts there is all of the string but ``span - 1`` bytes. Equal strings
have equal cores, so only the *surroundings* of cores that occur more than once are
compared, and each core counts as a single symbol there.

A task sorts the suffixes of its surroundings in shards and keeps each shard's Burrows-Wheeler
transform. The transforms are merged by refining their interleaving one symbol at a time: after ``k`` steps
the rows of all shards are ordered by their first ``k`` symbols, and rows that share them stand
in one interval. Nothing is sorted anew; a row's next place follows from its transform.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from cartwheel.llm.tokens import by_size
from cartwheel.sources.tables import written

LENGTH = 200
#: Places of a text looked at in one go.
SEGMENT = 1 << 20
#: Surroundings whose suffixes are sorted together, and those that are merged in one task.
SHARD, TASK = 2_000, 8_000
#: If a core has more different surroundings than this, all tasks compare them together.
MOST_AROUND = 20_000
LOW = np.uint64(0xFFFFFFFF)
HIGH = np.uint64(32)


def span_and_core(length: int) -> tuple[int, int]:
    """How many places in a string of ``length`` bytes can be picked, and how long a core is."""
    span = length * 3 // 10 + 1
    return span, length - span + 1


def window_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """At each place a 32-bit hash of the ``width`` bytes from there on."""
    base = 0x9E3779B1
    single = (data.astype(np.uint32) + np.uint32(1)) * np.uint32(0x85EBCA6B)
    hashed, covered = single, 1
    for bit in bin(width)[3:]:
        hashed = hashed[:-covered] * np.uint32(pow(base, covered, 1 << 32)) + hashed[covered:]
        covered *= 2
        if bit == "1":
            hashed = hashed[:-1] * np.uint32(base) + single[covered:]
            covered += 1
    hashed ^= hashed >> np.uint32(15)
    hashed *= np.uint32(0xC2B2AE3D)
    return hashed ^ (hashed >> np.uint32(13))


def sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` values in a row."""
    covered = 1
    while 2 * covered <= width:
        values = np.minimum(values[:-covered], values[covered:])
        covered *= 2
    return np.minimum(values[:len(values) - (width - covered)], values[width - covered:]) if covered < width else values


def core_places(data: np.ndarray, ends: np.ndarray, length: int) -> np.ndarray:
    """Where the cores of all strings of ``length`` bytes start, in texts that stand one after the other and end at ``ends``.

    The string's least hashed part decides. Its distance from the start, less whole
    spans, is the core's, so neighbouring strings mostly have the same core.
    """
    span, core = span_and_core(length)
    part = core % span or span
    whole = np.ones(max(0, len(data) - length + 1), bool)
    for end in ends[:-1].tolist():  # strings that would cross into the next text
        whole[max(0, end - length + 1):end] = False
    picked = np.zeros(len(data), bool)
    for at in range(0, len(whole), SEGMENT):
        piece = data[at:at + SEGMENT + length - 1]
        starts = np.arange(len(piece) - length + 1, dtype=np.uint32)
        hashed = window_hashes(piece, part).astype(np.uint64)
        least = sliding_least(hashed << HIGH | np.arange(len(hashed), dtype=np.uint64), length - part + 1)
        chosen = (starts + (least.astype(np.uint32) - starts) % np.uint32(span))[whole[at:at + len(starts)]]
        picked[at + chosen[np.flatnonzero(np.diff(chosen, prepend=~chosen[:1]))].astype(np.int64)] = True
    return np.flatnonzero(picked)


def _signed(values: list[int]) -> np.ndarray:
    return np.array(values, np.uint64).view(np.int64)


def text_keys(text: Column) -> list[Column]:
    """Two columns that stand for a text: equal texts are treated alike."""
    return [F.xxhash64(text).alias("text_hash"), F.octet_length(text).alias("text_size")]


def cores(texts: DataFrame, length: int) -> DataFrame:
    """``core`` and ``around`` (hashes of the core, and of it with its surroundings) at each place ``at`` that is picked in the texts."""
    span, size = span_and_core(length)

    def find(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            whole = frame["text"].tolist()
            for s in by_size(whole):
                raw = [t.encode("utf-8") for t in whole[s]]
                data, sizes = b"".join(raw), np.array([len(r) for r in raw])
                ends = np.cumsum(sizes)
                places = core_places(np.frombuffer(data, np.uint8), ends, length)
                texts_at = np.searchsorted(ends, places, side="right")
                first, stop = (ends - sizes)[texts_at], ends[texts_at]
                left, right = np.maximum(first, places - span + 1), np.minimum(stop, places + length)
                yield pd.DataFrame({
                    "text_hash": frame["text_hash"].to_numpy()[s][texts_at], "text_size": sizes[texts_at], "at": places - first,
                    "core": _signed([xxh3_64_intdigest(data[p:p + size]) for p in places.tolist()]),
                    "around": _signed([xxh3_64_intdigest(data[a:b], p - a) for a, b, p in zip(left.tolist(), right.tolist(), places.tolist())])})

    return texts.mapInPandas(find, "text_hash long, text_size int, at int, core long, around long")


def transform(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The Burrows-Wheeler transform of a shard.

    For each suffix in sorted order: the symbol before it, the row of the suffix that begins with that symbol, and its place.
    """
    wide = np.concatenate((symbols, np.zeros(3, np.uint16))).astype(np.uint64)
    key, covered = wide[:-3] << np.uint64(48) | wide[1:-2] << HIGH | wide[2:-1] << np.uint64(16) | wide[3:], 4
    while True:
        order = np.argsort(key)
        ordered = key[order]
        rank = np.empty(len(key), np.uint64)
        rank[order] = np.cumsum(np.concatenate(([1], ordered[1:] != ordered[:-1])))
        if rank[order[-1]] == len(key):
            return symbols[order - 1], (rank[order - 1] - np.uint64(1)).astype(np.int32), order
        key = rank << HIGH
        key[:-covered] |= rank[covered:]
        covered *= 2


def repeated_rows(before: np.ndarray, longer: np.ndarray, rows: np.ndarray, depth: int) -> np.ndarray:
    """Rows of several transforms, one after the other, whose suffixes share their first ``depth`` symbols with another row's.

    ``rows`` are those where such a prefix can end, in the order of the transforms. Each step moves all rows on by one symbol, puts them in
    the order of that symbol and splits intervals where it differs: the length of a common prefix is the number of steps that its interval
    holds out. A row that is alone in its interval stays alone, and leaves.
    """
    interval = np.zeros(len(rows), np.int32)
    for _ in range(depth):
        key = before[rows].astype(np.uint64) << HIGH | np.arange(len(rows), dtype=np.uint64)
        key.sort()
        order, symbol = key.astype(np.uint32), (key >> HIGH).astype(np.uint16)
        interval = interval[order]
        opens = np.ones(len(rows) + 1, bool)
        opens[1:-1] = (symbol[1:] != symbol[:-1]) | (interval[1:] != interval[:-1])
        together = np.flatnonzero(~(opens[:-1] & opens[1:]))
        rows, interval = longer[rows[order[together]]], np.cumsum(opens[:-1], dtype=np.int32)[together]
    return rows


def repeated_starts(frames: Iterator[pd.DataFrame], length: int) -> Iterator[pd.DataFrame]:
    """The ``first`` and ``last`` of the starts in each row's surroundings where a string begins that stands elsewhere in the partition too."""
    span, _ = span_and_core(length)
    numbers: dict[int, int] = {}
    keys, before, longer, string, start, n_rows = [], [], [], [], [], 0
    for frame in frames:
        for at in range(0, len(frame), SHARD):
            part = frame[at:at + SHARD]
            left, right = part["before"].tolist(), part["after"].tolist()
            symbols = np.frombuffer(b"".join([x for a, b in zip(left, right) for x in (a, b"c", b, b"e")]), np.uint8).astype(np.uint16) + np.uint16(1)
            sizes = np.array([len(a) + len(b) + 2 for a, b in zip(left, right)])
            firsts = np.cumsum(sizes) - sizes
            symbols[firsts + sizes - 1] = 0
            symbols[firsts + [len(a) for a in left]] = [numbers.setdefault(c, len(numbers) + 257) for c in part["core"].tolist()]
            last, rows, places = transform(symbols)
            of = np.searchsorted(firsts, places, side="right") - 1
            before.append(last), longer.append(rows + np.int32(n_rows)), string.append(of + sum(map(len, keys))), start.append((places - firsts[of]).astype(np.int32))
            keys.append(part[["core", "around"]])
            n_rows += len(symbols)
    if keys:
        offsets = np.concatenate(start)
        rows = repeated_rows(np.concatenate(before), np.concatenate(longer), np.flatnonzero(offsets >= span).astype(np.int32), span)
        found = pd.DataFrame({"string": np.concatenate(string)[rows], "start": offsets[rows]}).groupby("string")["start"].agg(["min", "max"])
        out = pd.concat(keys, ignore_index=True).iloc[found.index]
        yield out.assign(first=found["min"].to_numpy(), last=found["max"].to_numpy())


def _starts_by_hash(around: DataFrame, length: int) -> DataFrame:
    """The same as ``repeated_starts`` for cores with very many surroundings: equal strings meet by their hashes, spread over all tasks."""
    span, _ = span_and_core(length)

    def strings(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = [(c, h, i, xxh3_64_intdigest(a[i:] + b[:span - 1 - len(a) + i], len(a) - i))
                    for c, h, a, b in zip(frame["core"], frame["around"], frame["before"], frame["after"])
                    for i in range(len(a) + 1) if len(b) >= span - 1 - len(a) + i]
            out = pd.DataFrame(rows, columns=["core", "around", "start", "string"])
            yield out.assign(string=_signed(out["string"].tolist()))

    rows = written(around.mapInPandas(strings, "core long, around long, start int, string long"), "common-strings")
    again = written(rows.groupBy("core", "string").count().where("count > 1").drop("count"), "repeated-strings")
    return rows.join(again, ["core", "string"]).groupBy("core", "around").agg(F.min("start").alias("first"), F.max("start").alias("last"))


def repeated_ranges(docs: DataFrame, length: int = LENGTH, text: str = "text", most_around: int = MOST_AROUND) -> DataFrame:
    """``text_hash``, ``text_size`` and ``removed`` of each text that holds a string of ``length`` bytes which also starts elsewhere.

    ``removed`` has the byte ranges (``start``, ``stop``) of all such strings, in order, without overlaps.
    """
    span, core = span_and_core(length)
    texts = docs.select(*text_keys(F.col(text)), F.col(text).alias("text")).where(F.col("text_size") >= length)
    places = written(cores(texts, length), "cores")
    groups = written(places.groupBy("core").agg(F.count("*").alias("n"), F.min("around").alias("least"), F.max("around").alias("most")).where("n > 1")
                     .select("core", (F.col("least") != F.col("most")).alias("mixed")), "repeated-cores")
    found = written(places.join(groups, "core"), "repeated-places")

    # Where surroundings differ, one place of each kind is looked up in its text.
    kinds = (found.where("mixed").groupBy("core", "around")
             .agg(F.count("*").alias("n"), F.min(F.struct("text_hash", "text_size", "at")).alias("one")))
    looked_up = written(kinds.groupBy("one.text_hash", "one.text_size")
                        .agg(F.collect_list(F.struct("one.at", "core", "around", (F.col("n") > 1).alias("whole"))).alias("places")), "mixed-places")

    def surroundings(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = [(p["core"], p["around"], p["whole"], raw[max(0, p["at"] - span + 1):p["at"]], raw[p["at"] + core:p["at"] + length])
                    for t, listed in zip(frame["text"], frame["places"]) for raw in [t.encode("utf-8")] for p in listed]
            yield pd.DataFrame(rows, columns=["core", "around", "whole", "before", "after"]).drop_duplicates(["core", "around"])

    around = written(texts.join(looked_up, ["text_hash", "text_size"]).select("text", "places")
                     .mapInPandas(surroundings, "core long, around long, whole boolean, before binary, after binary")
                     .dropDuplicates(["core", "around"]), "surroundings")
    starts = "core long, around long, first int, last int"
    crowded = written(around.groupBy("core").count().where(F.col("count") > most_around).select("core"), "crowded-cores")
    merged = (around.join(crowded, "core", "left_anti").select("core", "around", "before", "after")
              .repartition(max(1, math.ceil(around.count() / TASK)), "core").mapInPandas(lambda frames: repeated_starts(frames, length), starts))
    both = merged.unionByName(_starts_by_hash(around.join(crowded, "core", "left_semi"), length))
    parts = written(around.select("core", "around", "whole", F.length("before").alias("n_before"), F.length("after").alias("n_after"))
                    .join(both, ["core", "around"], "left").where("whole or first is not null")
                    .select("core", "around", (F.when(F.col("whole"), 0).otherwise(F.col("first")) - F.col("n_before")).alias("from"),
                            F.when(F.col("whole"), core + F.col("n_after")).otherwise(F.col("last") - F.col("n_before") + length).alias("to")), "repeated-parts")
    everywhere = found.where("not mixed").select("text_hash", "text_size", F.greatest(F.col("at") - span + 1, F.lit(0)).alias("start"),
                                                 F.least(F.col("at") + length, "text_size").alias("stop"))
    partly = found.where("mixed").join(parts, ["core", "around"]).select("text_hash", "text_size", (F.col("at") + F.col("from")).alias("start"), (F.col("at") + F.col("to")).alias("stop"))
    ranges = everywhere.union(partly).groupBy("text_hash", "text_size").agg(F.array_sort(F.collect_set(F.struct("start", "stop"))).alias("ranges"))
    return written(ranges.select("text_hash", "text_size", joined_ranges(F.col("ranges")).alias("removed")), "removed-ranges")


def joined_ranges(ranges: Column) -> Column:
    """Sorted ranges as ranges that neither overlap nor touch."""
    def add(done: Column, new: Column) -> Column:
        last = F.element_at(done, -1)
        joined = F.struct(last["start"].alias("start"), F.greatest(last["stop"], new["stop"]).alias("stop"))
        return (F.when(F.size(done) == 0, F.array(new)).when(new["start"] > last["stop"], F.concat(done, F.array(new)))
                .otherwise(F.concat(F.slice(done, 1, F.size(done) - 1), F.array(joined))))

    return F.aggregate(ranges, F.array().cast("array<struct<start: int, stop: int>>"), add)


def without_repeated_strings(docs: DataFrame, length: int = LENGTH, doc_id: str = "doc_id", text: str = "text", most_around: int = MOST_AROUND) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``removed`` (byte ranges) and ``kept`` (the other bytes) of every row.

    A byte goes if any string of ``length`` bytes over it also starts at another place, in the same text or another;
    the first copy goes too. Texts are taken as UTF-8, and ``kept`` may begin or end inside a
    character. Null texts count as empty. Repeated rows and rows without a ``doc_id`` are
    rows like any other; further columns are ignored.
    """
    ranges = repeated_ranges(docs, length, text, most_around)
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    rows = rows.select("doc_id", "text", *text_keys(F.col("text"))).join(ranges, ["text_hash", "text_size"], "left")
    removed = F.coalesce("removed", F.array().cast("array<struct<start: int, stop: int>>"))
    data = F.encode("text", "UTF-8")
    starts = F.concat(F.array(F.lit(0)), F.transform("removed", lambda r: r["stop"]))
    stops = F.concat(F.transform("removed", lambda r: r["start"]), F.array("text_size"))
    pieces = F.transform(F.arrays_zip(starts.alias("a"), stops.alias("b")), lambda p: F.substring(data, p["a"] + 1, p["b"] - p["a"]).cast("string"))
    return rows.select("doc_id", F.col("text_size").cast("long").alias("n_bytes"), removed.alias("removed"),
                       F.when(F.col("removed").isNull(), data).otherwise(F.array_join(pieces, "").cast("binary")).alias("kept"))
