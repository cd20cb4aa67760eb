import itertools
import random

import numpy as np
from xxhash import xxh64_intdigest

from cartwheel.llm.components import connected_components
from cartwheel.llm.decontaminate import MASKS, benchmark_overlaps, without_benchmark_text
from cartwheel.llm.line_chunks import multi_line_chunks, without_repeated_passages
from cartwheel.llm.piecewise_hash import fingerprints, likeness, piecewise_hash
from cartwheel.llm.simhash import fingerprint_links, near_duplicates, shingle_hashes, simhash


def components(nodes, links):
    parent = {n: n for n in nodes}

    def root(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a, b in links:
        a, b = sorted((root(a), root(b)))
        parent[b] = a
    return {n: root(n) for n in nodes}


def sentence(rng, n):
    return " ".join("".join(rng.choice("abcdefghij") for _ in range(5)) for _ in range(n))


def test_components_of_chains_and_random_graphs(spark):
    rng = random.Random(3)
    links = [(i, i + 1) for i in range(100, 160)] + [(rng.randrange(60), rng.randrange(60)) for _ in range(40)] + [(None, 3), (7, 7)]
    found = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    real = [(a, b) for a, b in links if a is not None and a != b]
    assert found == {n: c for n, c in components({n for link in real for n in link}, real).items() if n != c}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_fingerprint_bits_are_majorities():
    text = "A quick  brown\tfox jumps\nover the LAZY dog " * 99
    words = "".join(c.lower() for c in text).split()
    hashes = [xxh64_intdigest(" ".join(words[i:i + 3]).encode(), 42) for i in range(len(words) - 2)]
    assert shingle_hashes(text) == hashes
    assert simhash(hashes) == sum((sum(h >> b & 1 for h in hashes) * 2 > len(hashes)) << b for b in range(64))
    assert simhash(shingle_hashes(" \n")) == 0 and shingle_hashes("Two words") == [xxh64_intdigest(b"two words", 42)]


def test_links_reach_all_fingerprints_within_three_bits(spark):
    rng, prints = random.Random(4), set()
    for family in range(12):  # a few large families of near fingerprints, and pairs at exactly three and four bits
        centre = rng.getrandbits(64)
        prints |= {centre, *(centre ^ sum(1 << b for b in rng.sample(range(64), rng.choice([1, 2, 3, 4, 5]))) for _ in range(60))}
    prints = sorted(prints)
    nodes = spark.createDataFrame([(i, p - (1 << 64) if p >> 63 else p) for i, p in enumerate(prints)], "node long, fingerprint long")
    links = [(r["a"], r["b"]) for r in fingerprint_links(nodes).collect()]
    near = [(i, j) for i, p in enumerate(prints) for j in range(i) if (p ^ prints[j]).bit_count() <= 3]
    assert all((prints[a] ^ prints[b]).bit_count() <= 3 for a, b in links)
    assert components(range(len(prints)), links) == components(range(len(prints)), near)


def test_near_duplicates_of_odd_rows(make_docs, odd_rows):
    found = near_duplicates(make_docs(odd_rows)).collect()
    assert len(found) == len(odd_rows)
    by_id = {r["doc_id"]: r for r in found}
    assert {by_id[d]["component_id"] for d in (1, 2, 3)} == {1} and by_id[2]["fingerprint"] == "0" * 16
    assert by_id[6]["component_id"] == 5 == by_id[None]["component_id"] and by_id[8]["component_id"] == 8
    assert near_duplicates(make_docs([])).count() == 0


def test_repeated_passages_go_but_for_the_first(make_docs):
    rng = random.Random(6)
    passage = [sentence(rng, 12) for _ in range(20)]
    rows = [(d, "\n".join([*(sentence(rng, 4) for _ in range(d)), *passage, sentence(rng, 4)])) for d in range(1, 6)]
    found = {r["doc_id"]: r for r in without_repeated_passages(make_docs(rows), removed_lines="gone").collect()}
    assert found[1]["text"] == rows[0][1] and found[1]["gone"] == 0
    for d, text in rows[1:]:
        left = found[d]["text"].split("\n")
        assert found[d]["gone"] >= 18 and len(left) == len(text.split("\n")) - found[d]["gone"]
        assert [line for line in text.split("\n") if line not in passage] == [line for line in left if line not in passage]


def test_line_dedup_of_odd_rows(make_docs, odd_rows):
    docs = make_docs(odd_rows)
    found = without_repeated_passages(docs)
    assert found.columns == docs.columns and found.count() == len(odd_rows)
    texts = {r["doc_id"]: r["text"] for r in found.collect()}
    before = dict(odd_rows)
    assert texts[None] == texts[5] == before[5] and len(texts[6]) < len(before[6])
    assert all(texts[d] == before[d] for d in (1, 2, 3, 4, 7, 8))
    assert without_repeated_passages(make_docs([])).count() == 0


def test_texts_that_share_three_lines_share_a_chunk():
    rng = random.Random(9)
    passage = [sentence(rng, 5) for _ in range(3)]
    around = lambda: [sentence(rng, 3) for _ in range(rng.randrange(4))]
    for _ in range(500):
        one, other = ({chunk for *_, chunk in multi_line_chunks("\n".join([*around(), *passage, *around()]))} for _ in range(2))
        assert one & other and all("\n" in chunk for chunk in one | other)


def test_one_or_two_long_lines_are_a_passage(make_docs):
    rng, rows, expected = random.Random(10), [], {}
    for sizes in ([50], [30, 20], [60, 5], [5, 60], [70, 70]):
        passage = [sentence(rng, n) for n in sizes]
        for copy in range(40):
            before, after = sentence(rng, 3), [sentence(rng, 3) for _ in range(3)]
            expected[len(rows)] = "\n".join([before, *(passage if copy == 0 else []), *after])
            rows.append((len(rows), "\n".join([before, *passage, *after])))
        expected[len(rows)] = ""
        rows.append((len(rows), "\n".join(passage)))
    assert {r["doc_id"]: r["text"] for r in without_repeated_passages(make_docs(rows)).collect()} == expected


def test_short_repeated_lines_and_the_first_copy_stay(make_docs):
    rng = random.Random(11)
    line, other = sentence(rng, 12), sentence(rng, 12)
    rows = [(1, "def one():\n  if a {\n    b\n  }\n}"), (2, "def two():\n  for c {\n    d\n  }\n}"), (3, "ha\nha\nha\nha"),
            (4, "\n".join([line] * 5)), (5, f"{other}\n{line}\n{line}"), (6, f"{line}\n{other}")]
    found = {r["doc_id"]: r["text"] for r in without_repeated_passages(make_docs(rows)).collect()}
    assert found == dict(rows) | {4: f"{line}\n{line}", 5: other}


def test_benchmark_passages_are_found_with_replaced_words(spark, make_docs, odd_rows):
    rng = random.Random(7)
    items = [sentence(rng, 30) for _ in range(3)]
    benchmark = spark.createDataFrame([*enumerate(items), (9, None), (10, "too short")], "item_id long, text string")
    changed = items[1].split()
    changed[9], changed[20] = "other", "thing"
    rows = [(21, f"{sentence(rng, 7)} {items[0].upper()}!"), (22, f"x {' '.join(changed)} y"), (23, sentence(rng, 400)),
            (24, " ".join(items[2].split()[10:])), (25, f"{items[0]}. {items[0]}")]
    docs = make_docs(odd_rows + rows)
    found = sorted(tuple(r) for r in benchmark_overlaps(docs, benchmark).collect())
    assert found == [(21, 0, 7, 30, 30), (22, 1, 1, 30, 28), (24, 2, 0, 20, 20), (25, 0, 0, 30, 30), (25, 0, 30, 30, 30)]
    kept = without_benchmark_text(docs, benchmark)
    assert kept.columns == docs.columns and kept.count() == len(odd_rows) + 1
    assert without_benchmark_text(docs, benchmark.limit(0)).count() == docs.count()
    assert benchmark_overlaps(make_docs([]), benchmark).count() == 0


def test_masks_reach_every_overlap_with_up_to_five_replaced_words():
    for replaced in range(1, 6):
        n = 12 + 3 * replaced  # the shortest overlap with so many, which begins and ends with equal words
        places = np.array(list(itertools.combinations(range(1, n - 1), replaced)))
        equal = np.ones((len(places), n), bool)
        np.put_along_axis(equal, places, False, axis=1)
        agrees = [equal[:, [at + i for i, c in enumerate(mask) if c == "1"]].all(axis=1) for mask in MASKS for at in range(n - len(mask) + 1)]
        assert np.any(agrees, axis=0).all()


def test_benchmark_passages_without_blanks_and_under_a_repeated_id(spark, make_docs):
    item = "".join(chr(0x4E00 + i * 37) for i in range(25))
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    rows = [(1, f"x{item[:9]}一{item[10:]}。"), (1, "a clean text"), (None, item), (2, item[:11])]
    assert {(r["n_words"], r["same_words"]) for r in benchmark_overlaps(make_docs(rows[:1]), benchmark).collect()} == {(25, 24)}
    assert sorted(r["text"] for r in without_benchmark_text(make_docs(rows), benchmark).collect()) == ["a clean text", item[:11]]


def test_piecewise_hashes_follow_shared_text(spark):
    rng = random.Random(8)
    one, other = sentence(rng, 900), sentence(rng, 900)
    texts = [one, one, f"new start {one}", one[:3600] + other[:1800], other, "", "a" * 100_000, "é", None]
    marks = [None if t is None else piecewise_hash(t) for t in texts]
    pairs = spark.createDataFrame([(marks[0], m) for m in marks] + [("4::", "4::")], "a string, b string")
    found = [r[0] for r in pairs.select(likeness(pairs["a"], pairs["b"])).collect()]
    assert marks[0] == marks[1] and found[:2] == [1.0, 1.0]
    assert found[2] > 0.9 and 0.4 < found[3] < 0.9 and found[4] < 0.25 and found[5] == 0 and found[8] is None and found[9] == 1
    assert all(m is None or len(m) < 150 for m in marks)
    assert np.mean([len(m.split(":")[1]) for m in marks[:5]]) > 20


def plain_fingerprint(text):
    """The same fingerprint, byte by byte: chunk ends depend on the last seven bytes only."""
    data, mask = text.encode(), 0xFFFFFFFF
    def mixed(i):
        h = sum((b + 1) * 0x9E3779B1 * pow(0x01000193, back, 1 << 32) for back, b in enumerate(reversed(data[max(0, i - 6):i + 1]))) & mask
        h = (h ^ (h >> 15)) * 0x85EBCA6B & mask
        return h ^ (h >> 13)
    hashes = [mixed(i) for i in range(len(data))]
    bits = max(2, (len(data) // 64).bit_length() - 2)
    while sum(h % (1 << bits) == 0 for h in hashes) >= 64:
        bits += 1
    letters, parts = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", []
    for size in (1 << bits, 2 << bits):
        chunks = [0]
        for i, h in enumerate(hashes):
            chunks[-1] = (chunks[-1] + h) & mask
            if h % size == 0 and len(chunks) < 64 and i < len(hashes) - 1:
                chunks.append(0)
        parts.append("".join(letters[c * 0xC2B2AE35 % (1 << 32) >> 26] for c in chunks))
    return f"{1 << bits}:{parts[0]}:{parts[1]}"


def test_fingerprints_of_a_table_equal_a_plain_version(spark):
    draw = random.Random(3)
    texts = ["a", "ß" * 5, "ab" * 400] + ["".join(draw.choice("abcdé \n") for _ in range(n)) for n in (6, 7, 8, 100, 999, 5000)]
    rows = [(i, t, "old") for i, t in enumerate(texts + [texts[-1], "", None])]
    found = fingerprints(spark.createDataFrame(rows, "doc_id long, text string, fingerprint string")).collect()
    assert [r["fingerprint"] for r in found] == [plain_fingerprint(t) for t in texts + texts[-1:]] + ["4::", "4::"]
    assert fingerprints(spark.createDataFrame([], "text string")).count() == 0
