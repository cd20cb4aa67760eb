"""The filter audit and the ranked search against plain versions that go through every document."""

import itertools
import math
import random
import re
from collections import Counter

import pyarrow as pa
import pytest

from cartwheel.llm.filter_audit import adjacent_swaps, filter_audit
from cartwheel.llm.ranked_search import Queries, best_scores, ranked_search

TERM = re.compile("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def test_neighbour_swaps_reach_every_order_once():
    order, seen = list("ABCDE"), {"ABCDE"}
    for i in adjacent_swaps(5):
        order[i:i + 2] = order[i + 1], order[i]
        seen.add("".join(order))
    assert len(seen) == 120 == 1 + len(list(adjacent_swaps(5)))


def plain_audit(docs, labels):
    first = {}
    for doc_id, text, _ in docs:
        first[text or ""] = min(first.get(text or "", doc_id), doc_id)
    parts = {}
    for doc_id, text, lang in docs:
        text = text or ""
        words = re.findall("[^\x20\x09-\x0D]+", text)
        fails = {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
                 "D": bool(re.search("[#$%&*|]", text)), "E": first[text] < doc_id}
        parts.setdefault(lang or "", []).append(({f for f in fails if fails[f]}, labels.get(doc_id, (0, 0))))
    for part, rows in parts.items():
        removals, steps = Counter(), []
        for order in itertools.permutations("ABCDE"):
            left, gone = rows, []
            for step, f in enumerate(order, 1):
                removed = [r for r in left if f in r[0]]
                redundant = sum(f in r[0] for r in gone)
                left, gone = [r for r in left if f not in r[0]], gone + removed
                removals[f] += len(removed)
                steps.append((part, "".join(order), step, len(left), len(removed), redundant, sum(r[0] == {f} for r in rows),
                              sum(r[1][0] == 1 for r in removed), sum(r[1][1] == 1 for r in removed)))
        yield from ((*s, removals[s[1][s[2] - 1]]) for s in steps)


def test_audit_equals_running_every_order(spark):
    pick = random.Random(4)
    texts = [" ".join(pick.choice(["river", "Stone", "LIGHT", "x#", "42", *map(str, range(150))][:pick.choice([5, 150])]) for _ in range(pick.choice([0, 20, 199, 200, 300]))) for _ in range(60)]
    docs = [(i, pick.choice([None, *texts]), pick.choice(["en", "fr", "", None])) for i in range(200)]
    labels = {i: (pick.choice([0, 1, None]), pick.choice([0, 1, None])) for i in range(0, 250, 2)}
    got = filter_audit(spark.createDataFrame(docs, "doc_id long, text string, lang string"),
                       spark.createDataFrame([(i, *x) for i, x in labels.items()], "doc_id long, quality int, toxic int"))
    assert sorted(map(tuple, got.collect())) == sorted(plain_audit(docs, labels))


def test_audit_of_odd_rows(spark, make_docs, odd_rows):
    labels = spark.createDataFrame([(5, 1, 0), (5, None, 1), (None, 1, 1)], "doc_id long, quality int, toxic int")
    last = filter_audit(make_docs(odd_rows), labels).where("filter_order = 'EABCD' AND step = 1").first()
    # Three plain texts, two empty ones and two repeated rows leave one each.
    assert (last["kept"], last["removed"], last["good_lost"], last["toxic_lost"]) == (6, 4, 0, 0)
    assert filter_audit(make_docs([(1, "x")]).limit(0), labels).count() == 0


def plain_ranking(docs, queries, most):
    terms = lambda text: Counter(TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or "")))
    counts = {d: c for d, c in ((d, terms(t)) for d, t in docs) if c}
    n_docs, total, having = len(counts), sum(c.total() for c in counts.values()), Counter(t for c in counts.values() for t in c)
    weight = {t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for t, n in having.items()}
    for query, text in queries:
        scores = []
        for d, c in counts.items():
            m = 50 + 50 * c.total() * n_docs // total
            score = sum(weight[t] * (10**9 * c[t] // (1000 * c[t] + 20 * m)) for t in terms(text) if t in c)
            if score:
                scores.append((-score, d))
        yield from ((query, rank, d, -s) for rank, (s, d) in enumerate(sorted(scores)[:most], 1))


@pytest.mark.parametrize("most", [3, 50])
def test_search_equals_scoring_every_document(spark, make_docs, most):
    pick = random.Random(6)
    word = lambda: pick.choice(["été", "River", "x1", *map(str, range(int(pick.paretovariate(0.5)) % 300 + 1))])
    docs = [(i, pick.choice([None, "", " ".join(word() for _ in range(pick.choice([1, 5, 50, 400])))])) for i in range(300)]
    docs += [(1000 + i, docs[i][1]) for i in range(0, 100, 7)]
    queries = [(i, " ".join(word() for _ in range(12))) for i in range(8)] + [(8, None), (9, "nowhere"), (10, "")]
    got = ranked_search(make_docs(docs), spark.createDataFrame(queries, "item_id long, text string"), most)
    assert sorted(map(tuple, got.collect())) == sorted(plain_ranking(docs, queries, most))


def test_search_of_odd_rows(spark, make_docs, odd_rows):
    queries = spark.createDataFrame([(1, "the LINE"), (1, "one"), (None, "line")], "item_id long, text string")
    found = [(r["query_id"], r["rank"], r["doc_id"]) for r in ranked_search(make_docs(odd_rows), queries).orderBy("rank").collect()]
    assert found == [(1, 1, 8), (1, 2, 5), (1, 3, 6)] or found == [(1, 1, 5), (1, 2, 6), (1, 3, 8)]
    assert ranked_search(make_docs(odd_rows).limit(0), queries).count() == 0
    assert ranked_search(make_docs(odd_rows), queries.limit(0)).count() == 0


def test_scoring_many_copies_keeps_only_the_best():
    queries = Queries([[b"river"], [b"river", b"stone"]], {b"river": 700, b"stone": 900}, 3000, 9000)
    texts = pa.array(["a river bed"] * 1000)
    batches = (pa.record_batch({"doc_id": pa.array(range(start, start - 1000, -1)), "text": texts, "queries": pa.array([[0, 1]] * 1000)}) for start in (2999, 1999, 999))
    rows = [tuple(r.values()) for batch in best_scores(queries, 5, batches) for r in batch.to_pylist()]
    score, = {r[2] for r in rows}
    assert score > 0 and sorted(rows) == [(query, doc, score) for query in (0, 1) for doc in range(5)]
