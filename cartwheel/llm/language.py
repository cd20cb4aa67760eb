"""Language of whole texts and of the spans inside them.

Every word gets a score for each learned language from its letter bigrams and
trigrams. The script that a word is written in leaves only the languages that
use that script. A Viterbi pass over the words, which charges a penalty for
each change of language, then labels spans; the language of the text is the
one that labels most of its letters.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel.llm.tokens import by_size

UNDETERMINED = "und"
GRAMS = 1 << 16
#: First and last code points of the ranges that hold each script's letters.
SCRIPTS = {
    "Latin": [(0x41, 0x24F), (0x1E00, 0x1EFF)],
    "Greek": [(0x370, 0x3FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x400, 0x52F)],
    "Armenian": [(0x530, 0x58F)],
    "Hebrew": [(0x590, 0x5FF)],
    "Arabic": [(0x600, 0x6FF), (0x750, 0x77F)],
    "Devanagari": [(0x900, 0x97F)],
    "Bengali": [(0x980, 0x9FF)],
    "Tamil": [(0xB80, 0xBFF)],
    "Thai": [(0xE00, 0xE7F)],
    "Georgian": [(0x10A0, 0x10FF)],
    "Hangul": [(0x1100, 0x11FF), (0xAC00, 0xD7AF)],
    "Kana": [(0x3040, 0x30FF)],
    "Han": [(0x3400, 0x4DBF), (0x4E00, 0x9FFF)],
}
N_SCRIPTS = len(SCRIPTS) + 1  # the last stands for all other letters
NOT_THIS_SCRIPT = -1e4
SPAN_TYPE = "array<struct<start int, end int, lang string>>"


@dataclass(frozen=True)
class LanguageModel:
    """``scores``: log probability of each hashed letter group by language; ``scripts``: 0 or a bar, by script and language;
    ``foreign``: the scripts that no language uses, whose words say nothing."""
    langs: tuple[str, ...]
    scores: np.ndarray
    scripts: np.ndarray
    foreign: np.ndarray


@functools.cache
def _letters() -> tuple[np.ndarray, np.ndarray]:
    """By code point: the lower-case letter, or 0 for anything else; and the script."""
    fold = np.zeros(0x110000, np.uint32)
    script = np.full(0x110000, N_SCRIPTS - 1, np.uint8)
    for code in range(0x110000):
        char = chr(code)
        if char.isalpha():
            low = char.lower()
            fold[code] = ord(low) if len(low) == 1 else code
    for number, ranges in enumerate(SCRIPTS.values()):
        for first, last in ranges:
            script[first:last + 1] = number
    return fold, script


def _grams(texts: list[str]) -> tuple[np.ndarray, ...]:
    """Letter groups of the texts joined by line ends: hashes of both sizes, whether a place counts, where words start, letters and code points."""
    fold, script = _letters()
    codes = np.frombuffer("\n".join([*texts, ""]).encode("utf-32-le", "surrogatepass"), "<u4")
    now = fold[codes]
    before = np.concatenate(([0], now[:-1])).astype(np.uint32)
    earlier = np.where(before == 0, 0, np.concatenate(([0], before[:-1]))).astype(np.uint32)
    pair = now * np.uint32(0x9E3779B1) + before * np.uint32(0x85EBCA77)
    triple = (pair ^ (pair >> np.uint32(15))) * np.uint32(0xC2B2AE3D) + earlier * np.uint32(0x27D4EB2F)
    within = (now | before) != 0
    starts = np.flatnonzero((now != 0) & (before == 0))
    return pair >> np.uint32(16), triple >> np.uint32(16), within, starts, now, codes


def fit_languages(labelled: DataFrame, text: str = "text", lang: str = "lang", sample_rows: int = 8000) -> LanguageModel:
    """A model of the languages named in ``lang``, fitted on a sample of about ``sample_rows`` texts of each.

    A language with fewer different texts is learned from all of them, so a rare one is learned from a table of any size.
    Rows with a null text or label are left out. The sample is chosen by the
    text's hash, so the same rows give the same model, and holds each text once, however many copies there are.
    With no labelled rows the model knows no language.
    """
    rows = labelled.select(F.col(text).alias("text"), F.col(lang).alias("lang")).dropna()
    shares = rows.groupBy("lang").agg((F.lit(sample_rows) / F.approx_count_distinct(F.xxhash64("text"))).alias("share"))
    place = F.pmod(F.xxhash64("text"), F.lit(1 << 60)) / F.lit(1 << 60)
    sample = rows.join(F.broadcast(shares), "lang").where((F.col("share") >= 1) | (place < F.col("share"))).select("text", "lang").distinct().repartition(8)

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: dict[str, tuple[np.ndarray, np.ndarray]] = {}
        for frame in frames:
            for name, part in frame.groupby("lang"):
                grams, scripts = seen.setdefault(name, (np.zeros((2, GRAMS), np.int64), np.zeros(N_SCRIPTS, np.int64)))
                texts = part["text"].tolist()
                for s in by_size(texts):
                    pair, triple, within, _, now, codes = _grams(texts[s])
                    grams[0] += np.bincount(pair[within], minlength=GRAMS)
                    grams[1] += np.bincount(triple[within], minlength=GRAMS)
                    scripts += np.bincount(_letters()[1][codes[now != 0]], minlength=N_SCRIPTS)
        yield pd.DataFrame([(k, g.tobytes(), s.tobytes()) for k, (g, s) in seen.items()], columns=["lang", "grams", "scripts"])

    # One row per language from each of eight tasks, whatever the size of the corpus.
    parts = sample.mapInPandas(count, "lang string, grams binary, scripts binary").collect()
    langs = tuple(sorted({r["lang"] for r in parts}))
    grams = np.zeros((len(langs), 2, GRAMS))
    scripts = np.zeros((len(langs), N_SCRIPTS))
    for r in parts:
        k = langs.index(r["lang"])
        grams[k] += np.frombuffer(r["grams"], np.int64).reshape(2, GRAMS)
        scripts[k] += np.frombuffer(r["scripts"], np.int64)
    logs = np.log((grams + 0.3) / (grams.sum(axis=2, keepdims=True) + 0.3 * 4096))
    used = scripts >= 0.01 * np.maximum(scripts.sum(axis=1, keepdims=True), 1)
    bars = np.where(used, 0.0, NOT_THIS_SCRIPT)
    return LanguageModel(langs, np.ascontiguousarray(logs.transpose(1, 2, 0), np.float32), np.ascontiguousarray(bars.T, np.float32), ~used.any(axis=0))


def best_path(scores: np.ndarray, first: np.ndarray, length: np.ndarray, penalty: float) -> np.ndarray:
    """The best language of each word, for many texts at once.

    ``scores`` holds a row per word; text ``i`` has the ``length[i]`` rows from ``first[i]``.
    """
    order = np.argsort(-length, kind="stable")
    first, length = first[order], length[order]
    active = np.searchsorted(-length, -np.arange(1, (length[0] if len(length) else 0) + 1), side="right")
    n_langs = scores.shape[1]
    kept = np.zeros(scores.shape, bool)
    source = np.zeros(len(scores), np.int16)
    total = np.zeros((len(first), n_langs))
    for step, n in enumerate(active):
        rows, now = first[:n] + step, total[:n]
        best = now.argmax(axis=1)
        switched = now[np.arange(n), best] - penalty
        stay = now >= switched[:, None]
        kept[rows], source[rows] = stay, best
        total[:n] = np.where(stay, now, switched[:, None]) + scores[rows]
    path = np.zeros(len(scores), np.int16)
    state = total.argmax(axis=1)
    for step in range(len(active) - 1, -1, -1):
        n = active[step]
        rows, now = first[:n] + step, state[:n]
        path[rows] = now
        state[:n] = np.where(kept[rows, now], now, source[rows])
    return path


def label_texts(model: LanguageModel, texts: list[str], penalty: float) -> list[tuple[str, float, list[dict]]]:
    """For each text its language, a score and its spans; see ``predict_languages``."""
    pair, triple, within, starts, now, codes = _grams(texts)
    sizes = np.array([len(t) + 1 for t in texts])
    offsets = np.concatenate(([0], np.cumsum(sizes)))
    if not len(starts) or not model.langs:
        return [(UNDETERMINED, 0.0, [])] * len(texts)
    places = np.flatnonzero(within)
    by_place = model.scores[0][pair[places]] + model.scores[1][triple[places]]
    words = np.add.reduceat(by_place, np.searchsorted(places, starts), axis=0)
    script = _letters()[1][codes[starts]]
    words = np.where(model.foreign[script][:, None], 0, words + model.scripts[script])
    first = np.searchsorted(starts, offsets)
    length = np.diff(first)
    path = best_path(words, first[:-1], length, penalty)
    letters = np.add.reduceat((now != 0).astype(np.int64), starts)
    ends = np.flatnonzero((now == 0) & (np.concatenate(([0], now[:-1])) != 0))
    turns = np.flatnonzero(np.concatenate(([True], path[1:] != path[:-1])) | np.isin(np.arange(len(path)), first))
    span_of_text = np.searchsorted(turns, first)
    out = []
    for i in range(len(texts)):
        a, b = first[i], first[i + 1]
        if a == b:
            out.append((UNDETERMINED, 0.0, []))
            continue
        share = np.bincount(path[a:b], letters[a:b], len(model.langs)) / letters[a:b].sum()
        winner = int(share.argmax())
        total = words[a:b].sum(axis=0, dtype=float)
        sure = 1 / np.exp(np.clip(total - total[winner], None, 50)).sum()
        edges = [*turns[span_of_text[i]:span_of_text[i + 1]].tolist(), b]
        spans = [{"start": int(starts[x] - offsets[i]), "end": int(ends[y - 1] - offsets[i]), "lang": model.langs[path[x]]}
                 for x, y in zip(edges, edges[1:])]
        out.append((model.langs[winner], float(min(1.0, share[winner] * max(sure, 1 / len(model.langs)))), spans))
    return out


def language_of(text: Column, model: LanguageModel, penalty: float = 12.0) -> Column:
    """The language of each text, the same as ``lang_pred`` of ``predict_languages``."""
    @F.pandas_udf("string")
    def find(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            texts = batch.fillna("").tolist()
            yield pd.Series([x[0] for s in by_size(texts) for x in label_texts(model, texts[s], penalty)], dtype=object)

    # A column used twice, as in a filter and a result, is then still worked out once.
    return find.asNondeterministic()(text)


def predict_languages(docs: DataFrame, model: LanguageModel, doc_id: str = "doc_id", text: str = "text",
                      penalty: float = 12.0) -> DataFrame:
    """``doc_id``, ``lang_pred``, ``score`` and ``spans`` of every row, from its text alone.

    ``score`` (0 to 1) is the share of letters that the language labels, times
    its probability against the other languages over the whole text. A span
    gives code point offsets. A null text, or one without a letter, is ``und`` with score 0 and
    no spans. Repeated rows each get a result; other columns are ignored.
    """
    def predict(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            texts = frame["text"].fillna("").tolist()
            found = [x for s in by_size(texts) for x in label_texts(model, texts[s], penalty)]
            yield pd.DataFrame({"doc_id": frame["doc_id"], "lang_pred": [x[0] for x in found],
                                "score": [x[1] for x in found], "spans": [x[2] for x in found]})

    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    id_type = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInPandas(predict, f"doc_id {id_type}, lang_pred string, score double, spans {SPAN_TYPE}")
