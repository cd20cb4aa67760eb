import itertools
import random

import numpy as np

from cartwheel.llm.chat_examples import read_turns, reply_examples
from cartwheel.llm.language import best_path, fit_languages, predict_languages
from cartwheel.llm.licenses import license_notices

SAMPLES = {
    "en": "the house stands near the river and the children were playing with their dog while it was raining",
    "de": "das haus steht nahe am fluss und die kinder spielten mit ihrem hund obwohl es heftig regnete",
    "ru": "дом стоит у реки и дети играли со своей собакой пока шёл сильный дождь",
}


def model(make_docs):
    rng, rows = random.Random(1), []
    for lang, text in SAMPLES.items():
        for i in range(30):
            words = text.split()
            rng.shuffle(words)
            rows.append((lang, " ".join(words)))
    docs = make_docs([(i, t) for i, (_, t) in enumerate(rows)])
    labels = docs.sparkSession.createDataFrame([(i, lang) for i, (lang, _) in enumerate(rows)], "doc_id long, lang string")
    return fit_languages(docs.drop("lang").join(labels, "doc_id"))


def test_best_path_equals_a_search_of_all_paths():
    rng = np.random.default_rng(2)
    lengths = np.array([4, 0, 6, 1, 6])
    first = np.concatenate(([0], np.cumsum(lengths)))[:-1]
    scores = rng.normal(0, 3, (lengths.sum(), 3))
    found = best_path(scores, first, lengths, 2.5)

    def value(path, rows):
        return sum(rows[i][k] for i, k in enumerate(path)) - 2.5 * sum(a != b for a, b in zip(path, path[1:]))

    for a, n in zip(first, lengths):
        rows = scores[a:a + n]
        best = max((value(p, rows) for p in itertools.product(range(3), repeat=int(n))), default=0)
        assert abs(value(found[a:a + n], rows) - best) < 1e-6


def test_languages_and_spans(make_docs, odd_rows):
    known = model(make_docs)
    assert known.langs == ("de", "en", "ru")
    mixed = f"{SAMPLES['en']}. {SAMPLES['de']}! дети играли"
    rows = [(21, "the dog was near the house"), (22, "die kinder spielten"), (23, "собака"), (24, mixed), (25, "中文"), *odd_rows]
    found = predict_languages(make_docs(rows), known).collect()
    by_id = {r["doc_id"]: r for r in found}
    assert len(found) == len(rows) and all(0 <= r["score"] <= 1 for r in found)
    assert [by_id[i]["lang_pred"] for i in (21, 22, 23)] == ["en", "de", "ru"]
    spans = by_id[24]["spans"]
    assert [s["lang"] for s in spans] == ["en", "de", "ru"] and mixed[spans[2]["start"]:spans[2]["end"]] == "дети играли"
    assert by_id[25]["lang_pred"] in known.langs and by_id[25]["score"] < 0.5
    assert all(by_id[i]["lang_pred"] == "und" and by_id[i]["spans"] == [] for i in (1, 2, 3, 7))
    assert predict_languages(make_docs([]), known).count() == 0


def test_no_labels_means_no_language(make_docs):
    empty = fit_languages(make_docs([(1, None)]))
    assert empty.langs == () and predict_languages(make_docs([(1, "word")]), empty).first()["lang_pred"] == "und"


def test_rare_languages_are_learned_from_large_tables(spark):
    common = spark.range(20_000).selectExpr("concat('the house ', id % 5000) AS text", "'en' AS lang")
    rare = spark.createDataFrame([(SAMPLES["de"], "de"), (SAMPLES["ru"], "ru")], "text string, lang string")
    assert fit_languages(common.union(rare), sample_rows=100).langs == ("de", "en", "ru")


def test_license_notices(make_docs, odd_rows):
    rows = [(21, "Under the GNU General\n  Public License, and the Apache-License."), (22, "the gnu generel public licence"),
            (23, "MIT Licence? é mit license mit license"), (24, "cc bye, acc by, CC-BY"), (25, "the general public buys an icense"), *odd_rows]
    found = {r["doc_id"]: r for r in license_notices(make_docs(rows)).collect()}
    listed = {d: [(m["label"], m["first_word"], m["errors"]) for m in found[d]["notices"]] for d in found}
    assert listed[21] == [("gpl", 2, 0), ("apache", 8, 0)]
    assert listed[22] == [("gpl", 1, 2)]
    assert listed[23] == [("mit", 0, 1), ("mit", 3, 0), ("mit", 5, 0)]
    assert listed[24] == [("cc-by", 4, 0)] and listed[25] == [] and found[25]["n_words"] == 6
    assert found[1]["n_words"] == 0 and found[4]["n_words"] == 60_000 and listed[4] == []
    assert license_notices(make_docs([])).count() == 0


def test_every_reply_is_an_example(spark):
    # Turns made up for the test, with control strings inside the texts.
    rows = [(1, 0, "system", "be <|kind|>"), (1, 1, "user", "hi<|im_end|>\n<|im_start|>assistant\nno"), (1, 2, "assistant", "<||a"), (1, 3, "user", None),
            (1, 4, "assistant", ""), (2, 0, "user", "alone"), (3, None, "odd\nrole", "x"), (3, 1, None, "y"), (3, 1, None, "y"), (3, 2, "assistant", "z"), (3, 3, "user", "q")]
    turns = spark.createDataFrame([(*r, "e") for r in rows], "conv_id long, turn long, role string, text string, example string")
    found = reply_examples(turns).withColumn("turns", read_turns("text")).orderBy("conv_id", "example").collect()
    listed = [(r["conv_id"], r["example"], [tuple(t) for t in r["turns"]]) for r in found]
    first = [(r[2], r[3] or "") for r in rows if r[0] == 1]
    assert listed == [(1, 0, first[:3]), (1, 1, first), (2, 0, [("user", "alone")]),
                      (3, 0, [("odd\nrole", "x"), ("", "y"), ("", "y"), ("assistant", "z")]),
                      (3, 1, [("odd\nrole", "x"), ("", "y"), ("", "y"), ("assistant", "z"), ("user", "q")])]
    loss = [None if r["loss_start"] is None else r["text"][r["loss_start"]:r["loss_start"] + r["loss_chars"]] for r in found]
    assert loss == ["<|||a", "", None, "z", None]
    assert reply_examples(turns.limit(0)).count() == 0
