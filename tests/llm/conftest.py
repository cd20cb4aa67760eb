import os
import random

import pytest

DOC_TYPE = "doc_id long, text string, lang string, source string, n_chars long, words string, at int, hash string, removed string, part int"


@pytest.fixture(scope="session")
def make_docs(spark):
    """Makes a table of documents from (doc_id, text) pairs, with more columns whose names the operators also use."""
    def make(rows):
        return spark.createDataFrame([(d, t, "en", "a", len(t or ""), "x", 1, "y", "z", 2) for d, t in rows], DOC_TYPE)
    return make


@pytest.fixture(scope="session")
def odd_rows():
    """Null and empty texts, blanks, a very long text, copies, a repeated row and a row without an id."""
    words = random.Random(5)
    long = " ".join(words.choice(["river", "stone", "light", "été", "Größe", "42"]) + str(words.randrange(50)) for _ in range(60_000))
    plain = "The first line of it.\nThe second line follows here.\nAnd a third one ends it."
    return [(1, None), (2, ""), (3, " \n\t "), (4, long), (5, plain), (6, plain), (7, "... 123 !!"), (7, "... 123 !!"), (None, plain), (8, "One")]


@pytest.fixture(scope="session")
def word_tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="session")
def byte_tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
