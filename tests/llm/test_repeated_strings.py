"""Removal of repeated byte strings against a version that looks at every string."""

import random
from collections import Counter

import numpy as np
import pytest

from cartwheel.llm.repeated_strings import repeated_rows, transform, without_repeated_strings


def plain_removal(texts, length):
    """The remaining bytes of each text, and the ranges that went."""
    places = Counter(t[i:i + length] for t in texts for i in range(len(t) - length + 1))
    out = []
    for text in texts:
        gone = bytearray(len(text) + 1)
        for i in range(len(text) - length + 1):
            if places[text[i:i + length]] > 1:
                gone[i:i + length] = b"\1" * length
        edges = [i for i in range(len(text) + 1) if gone[i] != (gone[i - 1] if i else 0)]
        out.append((bytes(b for b, g in zip(text, gone) if not g), list(zip(edges[::2], edges[1::2]))))
    return out


def compare(docs, texts, length, **options):
    got = sorted((r["doc_id"], bytes(r["kept"]), [tuple(x) for x in r["removed"]], r["n_bytes"]) for r in without_repeated_strings(docs, length, **options).collect())
    raw = [(t or "").encode() for t in texts]
    assert got == [(i, kept, ranges, len(raw[i])) for i, (kept, ranges) in enumerate(plain_removal(raw, length))]


@pytest.fixture(scope="module")
def texts():
    """Made-up texts that share passages, also within one text, with periodic and empty ones among them."""
    pick = random.Random(3)
    passages = ["".join(pick.choice("abé ") for _ in range(pick.randrange(10, 60))) for _ in range(10)]
    made = ["".join(pick.choice([pick.choice(passages), "".join(pick.choice("xyz") for _ in range(pick.randrange(1, 40)))])
                    for _ in range(pick.randrange(1, 12))) for _ in range(150)]
    return [None, "", "a" * 300, "b" * 19, "ab" * 100, *made, *made[:5]]


@pytest.mark.parametrize("most_around", [20_000, 3])
def test_equals_a_look_at_every_string(make_docs, texts, most_around):
    compare(make_docs(list(enumerate(texts))), texts, 20, most_around=most_around)


def test_rows_without_ids_repeated_rows_and_empty_tables(make_docs, odd_rows):
    found = without_repeated_strings(make_docs(odd_rows), 40).collect()
    assert len(found) == len(odd_rows)
    assert {(r["doc_id"], len(r["kept"])) for r in found if r["doc_id"] in (5, 6, None)} == {(5, 0), (6, 0), (None, 0)}
    assert without_repeated_strings(make_docs(odd_rows).limit(0)).count() == 0


def test_merged_transforms_find_shared_prefixes_across_shards():
    shards = [np.frombuffer(t, np.uint8).astype(np.uint16) * (np.frombuffer(t, np.uint8) != ord(".")) for t in (b"banana.bandit.", b"cabana.")]
    parts = [transform(s) for s in shards]
    before, places = np.concatenate([p[0] for p in parts]), np.concatenate([parts[0][2], parts[1][2] + len(shards[0])])
    longer = np.concatenate([parts[0][1], parts[1][1] + len(shards[0])]).astype(np.int32)
    text, depth = b"banana.bandit.cabana.", 3
    can_end = np.flatnonzero([b"." not in text[p - depth:p] and p >= depth for p in places]).astype(np.int32)
    found = Counter(text[p:p + depth] for p in places[repeated_rows(before, longer, can_end, depth)])
    assert found == {b"ban": 3, b"ana": 3}
