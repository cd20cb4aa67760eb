"""Removal of passages that repeat across documents: several lines, or a single long one.

Lines are hashed, and a rolling hash over two lines decides after which of them a
chunk may end, so a shared passage is cut the same way whatever stands around it. One
or two lines with many words are a chunk whatever the rolling hash says. The
first copy of a chunk stays where it is; later ones are taken out of their documents, if together
they make up a passage. A few short lines that many texts have, such as closing brackets, stay.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from cartwheel.sources.tables import written

#: From this many words on, one or two lines are a passage of their own.
LONG_WORDS = 50
#: Repeated lines in a row with fewer characters than this (about ten words) stay.
LEAST_CHARS = 60


def boundaries(hashes: list[int]) -> list[bool]:
    """Whether a chunk may end with each line: everywhere but where the rolling hash is greater than at both neighbours.

    Of two lines in a row at least one is a boundary, whatever stands around
    them. So two texts that share three lines always share a chunk.
    """
    rolled = [(31 * a + b) * 0x9E3779B97F4A7C15 & 0xFFFFFFFFFFFFFFFF for a, b in zip(hashes, hashes[1:])]
    peaks = [a < b > c for a, b, c in zip(rolled, rolled[1:], rolled[2:])]
    return [False, True, *[not p for p in peaks], True][:len(hashes)]


def multi_line_chunks(text: str) -> Iterator[tuple[int, int, str]]:
    """First line, line after the last, and text of every chunk: from each line to the next boundary after it. Blank lines do not count.

    A chunk ends with its second line if the two have ``LONG_WORDS`` words, and a line that has as many
    is also a chunk alone. So texts that share one or two lines with that many words share a chunk that holds them, or one for each.
    """
    lines = text.split("\n")
    filled = [i for i, line in enumerate(lines) if line and not line.isspace()]
    ends = boundaries([xxh64_intdigest(lines[i]) >> 1 for i in filled])
    words = [len(lines[i].split()) for i in filled]
    for at, start in enumerate(filled):
        if words[at] >= LONG_WORDS:
            yield start, start + 1, lines[start]
        if at + 1 == len(filled) or min(words[at:at + 2]) >= LONG_WORDS and filled[at + 1] == start + 1:
            continue  # no line follows, or both are chunks alone
        stop = filled[at + 1 if ends[at + 1] or sum(words[at:at + 2]) >= LONG_WORDS else at + 2] + 1
        yield start, stop, "\n".join(lines[start:stop])


def _hash(chunk: str) -> int:
    return xxh64_intdigest(chunk) - (1 << 63)


def repeated_chunks(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``print`` (a hash of the text) and ``removed``: the line ranges (``start``, ``stop``) that repeat chunks which stand earlier.

    Earlier is by ``doc_id``, then by line. A copy that begins inside the first one counts from where that ends. Chunks with equal hashes are
    compared byte by byte, and stay if any of them differs. Only documents with such ranges have a row.
    """
    def places(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield pd.DataFrame([(d, p, a, b, _hash(chunk)) for d, p, t in zip(frame["doc_id"], frame["print"], frame["text"])
                                for a, b, chunk in multi_line_chunks(t)], columns=["doc_id", "print", "start", "stop", "hash"])

    def contents(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:  # a passage that very many documents share leaves each batch once
            chunks = {"\n".join(lines[r["start"]:r["stop"]]) for t, ranges in zip(frame["text"], frame["ranges"])
                      for lines in [t.split("\n")] for r in ranges}
            yield pd.DataFrame([(_hash(chunk), chunk) for chunk in chunks], columns=["hash", "chunk"])

    def joined(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            frame["removed"] = [merged_ranges([(r["start"], r["stop"]) for r in ranges]) for ranges in frame["ranges"]]
            yield frame[["doc_id", "print", "removed"]]

    rows = (docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
            .where("doc_id IS NOT NULL AND text IS NOT NULL").withColumn("print", F.xxhash64("text")))
    found = written(rows.select("doc_id", "print", "text")
                    .mapInPandas(places, "doc_id long, print long, start int, stop int, hash long"), "line-chunks")
    # Each side of a join is a table of its own, so that Spark can split the rows of a passage that very many documents share.
    repeated = written(found.groupBy("hash").agg(F.count("*").alias("n"), F.min(F.struct("doc_id", "start", "stop")).alias("first"))
                       .where("n > 1").select("hash", "first"), "repeated-hashes")
    after_first = F.when(F.col("doc_id") == F.col("first.doc_id"), F.greatest("start", "first.stop")).otherwise(F.col("start"))
    copies = written(found.join(repeated, "hash").withColumn("after_first", after_first).drop("first"), "repeated-chunks")
    by_text = lambda chunks: chunks.groupBy("doc_id", "print").agg(F.collect_set(F.struct("start", "stop")).alias("ranges"))
    differing = written(rows.join(by_text(copies), ["doc_id", "print"]).select("text", "ranges").mapInPandas(contents, "hash long, chunk string")
                        .groupBy("hash").agg(F.min("chunk").alias("least"), F.max("chunk").alias("most")).where("least <> most").select("hash"), "differing-chunks")
    later = copies.where("after_first < stop").join(differing, "hash", "left_anti").withColumn("start", F.col("after_first"))
    return by_text(later).mapInPandas(joined, "doc_id long, print long, removed array<struct<start: int, stop: int>>")


def merged_ranges(ranges: list[tuple[int, int]]) -> list[dict[str, int]]:
    """The same lines as ranges that neither overlap nor touch."""
    out: list[dict[str, int]] = []
    for start, stop in sorted(ranges):
        if out and start <= out[-1]["stop"]:
            out[-1]["stop"] = max(stop, out[-1]["stop"])
        else:
            out.append({"start": start, "stop": stop})
    return out


def without_repeated_passages(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", removed_lines: str | None = None) -> DataFrame:
    """``docs`` with every later copy of a passage of several lines, or of a single long one, taken out of ``text``.

    All rows and columns stay; a text that only repeats others becomes empty. Repeated lines stay where those in a row have
    fewer than ``LEAST_CHARS`` characters.
    ``removed_lines`` names an added column with the number of lines taken out.
    Null texts stay null, and rows without a ``doc_id`` stay as they are. Rows that repeat a ``doc_id`` and its text are treated alike.
    """
    removed = repeated_chunks(docs, doc_id, text).select(
        F.col("doc_id").alias("_removed_id"), F.col("print").alias("_removed_print"), F.col("removed").alias("_removed"))
    lines = F.split(docs[text], "\n", -1)
    size = lambda r: F.length(F.array_join(F.slice(lines, r["start"] + 1, r["stop"] - r["start"]), "\n"))
    joined = (docs.join(removed, (docs[doc_id] == removed["_removed_id"]) & (F.xxhash64(docs[text]) == removed["_removed_print"]), "left")
              .withColumn("_removed_ranges", F.filter(removed["_removed"], lambda r: size(r) >= LEAST_CHARS)))
    ranges = F.col("_removed_ranges")  # a column of its own, as it is looked up for every line
    kept = F.filter(lines, lambda line, i: ~F.exists(ranges, lambda r: (i >= r["start"]) & (i < r["stop"])))
    columns = [F.when(ranges.isNull(), docs[c]).otherwise(F.array_join(kept, "\n")).alias(c) if c == text else docs[c]
               for c in docs.columns]
    if removed_lines:
        columns.append(F.coalesce(F.aggregate(ranges, F.lit(0), lambda n, r: n + r["stop"] - r["start"]), F.lit(0)).cast("long").alias(removed_lines))
    return joined.select(*columns)
