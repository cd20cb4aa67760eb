"""Short licence notices in texts, also with small spelling mistakes.

A phrase that allows ``k`` errors is cut into ``k + 1`` parts. At least one of
them stands unchanged in any match, so plain searches for the parts find all
candidates, and only the text around these goes through the slower approximate matching.
"""

from __future__ import annotations

import bisect
import itertools
from collections.abc import Iterator
from dataclasses import dataclass, field

import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NOTICES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
#: Letters and digits stay, capitals become small; all other ASCII characters separate words.
TO_WORDS = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256))
CHARS_PER_ERROR = 10
MATCH_TYPE = "array<struct<label: string, first_word: long, n_words: long, errors: int, found: string>>"


@dataclass
class Phrase:
    text: str
    label: str
    errors: int = field(init=False)
    seeds: list[tuple[int, str]] = field(init=False)
    fuzzy: regex.Pattern = field(init=False)

    def __post_init__(self):
        self.errors = len(self.text) // CHARS_PER_ERROR
        cuts = [len(self.text) * i // (self.errors + 1) for i in range(self.errors + 2)]
        self.seeds = [(a, self.text[a:b]) for a, b in zip(cuts, cuts[1:])]
        self.fuzzy = regex.compile(rf"(?b)(?<= )(?:{regex.escape(self.text)}){{e<={self.errors}}}(?= )")


def find_notices(text: str, phrases: list[Phrase]) -> tuple[int, list[dict]]:
    """The number of words, and every match in order of its place."""
    words = text.encode("utf-8").translate(TO_WORDS).split()
    line = f" {b' '.join(words).decode('utf-8')} "
    found, starts = [], []
    for phrase in phrases:
        places = set()
        for shift, seed in phrase.seeds:
            at = line.find(seed)
            while at >= 0:
                places.add(at - shift)
                at = line.find(seed, at + 1)
        seen = -1
        for place in sorted(places):
            if place <= seen:  # another part of the match before
                continue
            match = phrase.fuzzy.search(line, max(0, place - phrase.errors), place + len(phrase.text) + phrase.errors + 1)
            if match:
                seen = match.start() + phrase.errors
                starts = starts or list(itertools.accumulate((len(w) + 1 for w in line[1:-1].split(" ")), initial=1))
                found.append({"label": phrase.label, "first_word": bisect.bisect_left(starts, match.start()),
                              "n_words": match[0].count(" ") + 1, "errors": sum(match.fuzzy_counts), "found": match[0]})
    return len(words), sorted(found, key=lambda m: (m["first_word"], m["label"]))


def license_notices(docs: DataFrame, notices: dict[str, str] = NOTICES, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``n_words`` and ``notices`` of every row: label, first word (from 0), words, errors and wording of each match.

    A phrase may have one inserted, missing or changed character for every ten
    that it has; it begins and ends with whole words. ``errors`` is 0 where its words stand unchanged. A null or empty
    text has no words. Repeated rows each get a result; other columns are ignored.
    """
    def scan(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        phrases = [Phrase(text, label) for text, label in notices.items()]
        for frame in frames:
            found = [find_notices(t, phrases) for t in frame["text"].fillna("")]
            yield pd.DataFrame({"doc_id": frame["doc_id"], "n_words": [x[0] for x in found], "notices": [x[1] for x in found]})

    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    return rows.mapInPandas(scan, f"doc_id long, n_words long, notices {MATCH_TYPE}")
