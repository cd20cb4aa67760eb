"""Token ids of whole texts, with the ids of words already met kept between texts.

Most of a corpus consists of words that were tokenized before. When a
tokenizer treats white space only as a separator, a text's ids are its words'
ids one after the other, so each new word is tokenized once per worker.
Other tokenizers are given whole texts.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Iterable, Iterator

import numpy as np
from tokenizers import Tokenizer

LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
ID_TYPE = np.dtype("<u4")


def by_size(texts: list, most_chars: int = 2_000_000) -> Iterator[slice]:
    """Slices of ``texts`` that hold about ``most_chars`` characters each, or one longer text."""
    start = size = 0
    for i, text in enumerate(texts):
        size += len(text)
        if size >= most_chars:
            yield slice(start, i + 1)
            start, size = i + 1, 0
    if start < len(texts):
        yield slice(start, len(texts))


class TextEncoder:
    """Encodes texts as little-endian unsigned 32-bit ids.

    ``ordinary``: strings such as ``<|endoftext|>`` inside a text are encoded as
    plain characters and never give a special id. ``most_words`` bounds the memory for known words.
    """

    def __init__(self, path: str, ordinary: bool = False, most_words: int = 500_000):
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.encode_special_tokens = ordinary
        self._most_words = most_words
        ids = self._ids
        self._by_word = all(
            ids(f"{a}{gap}{b}") == ids(a) + ids(b)
            for a, b in (("one", "two"), ("x.", ",y"), ("7", "'s"), ("é", "z")) for gap in (" ", "\n", " \t "))
        self._no_case = ids("AND") == ids("and")
        self._known = WordIds(self._tokenizer)

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def token_id(self, token: str) -> int | None:
        return self._tokenizer.token_to_id(token)

    def encode(self, texts: Iterable[str]) -> list[bytes]:
        if not self._by_word:
            return [np.array(e.ids, ID_TYPE).tobytes()
                    for e in self._tokenizer.encode_batch(list(texts), add_special_tokens=False)]
        out = []
        for text in texts:
            if len(self._known) > self._most_words:
                self._known.clear()
            out.append(b"".join(map(self._known.__getitem__, self._words(text))))
        return out

    def _words(self, text: str) -> list[bytes]:
        raw = text.encode("utf-8")
        # Combining accents (lead bytes CC, CD) can join a capital differently; <| may open a special token.
        if self._no_case and b"\xcc" not in raw and b"\xcd" not in raw and b"<|" not in raw:
            raw = raw.translate(LOWER)
        return raw.split()


class WordIds(dict):
    """Ids of words by their UTF-8 bytes; a missing word is tokenized when first asked for.

    A word of plain Latin letters is one unit for the tokenizer and can go
    straight to its merge step, if a check at the start finds that this gives the same ids.
    """

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self._tokenizer, self._merge = tokenizer, tokenizer.model.tokenize
        self._bytes = {ord(c): tokenizer.pre_tokenizer.pre_tokenize_str(c)[0][0] for c in "ßàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿ"} \
            if tokenizer.pre_tokenizer else {}
        self._plain = re.compile("[a-zß-öø-ÿÀ-ÖØ-Þ]+").fullmatch
        if any(self._whole(w) != self._letters(w) for w in ("the", "éèñßüö", "Être", "straße", "zzzzqqq")):
            self._plain = lambda word: None

    def _whole(self, word: str) -> list[int]:
        return self._tokenizer.encode(word, add_special_tokens=False).ids

    def _letters(self, word: str) -> list[int]:
        return [t.id for t in self._merge(word if word.isascii() else word.lower().translate(self._bytes))]

    def __missing__(self, raw: bytes) -> bytes:
        if raw[-1:] in (b".", b",") and raw[-2:-1].isalpha():  # the word's ids, then those of the sign
            ids = self[raw[:-1]] + self[raw[-1:]]
        else:
            word = raw.decode("utf-8")
            ids = np.array(self._letters(word) if self._plain(word) else self._whole(word), ID_TYPE).tobytes()
        self[raw] = ids
        return ids


@functools.lru_cache(maxsize=2)
def encoder(path: str, ordinary: bool = False) -> TextEncoder:
    """One encoder per worker process, which keeps its words from task to task."""
    return TextEncoder(path, ordinary)
