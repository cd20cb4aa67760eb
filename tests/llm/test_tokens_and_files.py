import os
import tempfile
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from cartwheel.llm.packing import best_fit, pack_documents, packed_pieces
from cartwheel.llm.token_scan import scan_documents
from cartwheel.llm.token_store import build_levels, find_slots, read_documents, write_ids, write_token_store
from cartwheel.llm.tokens import TextEncoder, by_size
from cartwheel.session import work_folder

ODD_TEXTS = ["", "  ", "A\x01b \x01", "J̌x É ΟΔΟΣ, ΟΔΟΣ", "<|endoftext|> <|ENDOFTEXT|> a<|startoftext|>.", "it's 'S can'T, I'LL... x,, .",
             "12 345, x y ́a", "中文 字。日本\x1c\x1dz", "İstanbul K \x85 q", "Straße. ÊTRE, ça"]


@pytest.mark.parametrize("ordinary", [False, True])
@pytest.mark.parametrize("name", ["word_tokenizer", "byte_tokenizer"])
def test_word_by_word_ids_equal_whole_text_ids(request, name, ordinary):
    path = request.getfixturevalue(name)
    whole = Tokenizer.from_file(path)
    whole.encode_special_tokens = ordinary
    encoder = TextEncoder(path, ordinary, most_words=3)
    for text, ids in zip(ODD_TEXTS * 2, encoder.encode(ODD_TEXTS * 2)):
        assert np.frombuffer(ids, "<u4").tolist() == whole.encode(text, add_special_tokens=False).ids


def test_slices_cover_all_texts():
    texts = ["a" * n for n in (5, 0, 30, 1, 1, 9)]
    assert [texts[s] for s in by_size(texts, 10)] == [texts[:3], texts[3:]]
    assert list(by_size([])) == []


def test_perfect_hash_gives_each_key_its_own_slot():
    keys = np.random.default_rng(1).integers(0, 2**63, 5000, dtype=np.uint64)
    levels = build_levels(keys)
    assert sorted(find_slots(levels, keys)) == list(range(5000))


def expected_ids(path, text, end):
    return [*Tokenizer.from_file(path).encode(text or "", add_special_tokens=False).ids, end]


def test_store_returns_what_was_written(spark, make_docs, odd_rows, word_tokenizer):
    docs, folder = make_docs(odd_rows), work_folder(spark, "test-store")
    write_token_store(docs, folder, word_tokenizer, 1)
    wanted = make_docs([(d, "") for d in (1, 4, 5, 7, 7, 99, None)])
    found = [(r["doc_id"], np.frombuffer(r["ids"], "<u4").tolist()) for r in read_documents(spark, folder, wanted).collect()]
    texts = dict(odd_rows)
    assert sorted(found) == sorted((d, expected_ids(word_tokenizer, texts[d], 1)) for d in (1, 4, 5, 7, 7))


def test_store_of_an_empty_table(spark, make_docs, word_tokenizer):
    folder = work_folder(spark, "test-store")
    write_token_store(make_docs([]), folder, word_tokenizer, 1)
    assert read_documents(spark, folder, make_docs([(1, "")])).count() == 0


def test_scan_joins_documents_across_blocks(spark):
    folder = tempfile.mkdtemp(prefix="cartwheel-flat-", dir="/tmp")
    files = {"a": [5, 0, 0, 7, 7, 7, 7, 7, 7, 7, 0], "b": [7] * 9, "c": [], "d": [0]}
    for name, ids in files.items():
        with open(os.path.join(folder, name), "wb") as out:
            out.write(np.array(ids, "<u2").tobytes())
    names = spark.createDataFrame([("a",), ("a",), ("b",), ("c",), ("d",), (None,)], "file string")
    for block in (1, 2, 3, 100):
        found = {tuple(r) for r in scan_documents(names, folder, 0, block_ids=block).collect()}
        assert found == {("a", 0, 0, 2), ("a", 1, 2, 1), ("a", 2, 3, 8), ("b", 0, 0, 9), ("d", 0, 0, 1)}


def test_scan_counts_what_the_writer_wrote(spark, make_docs, odd_rows, byte_tokenizer):
    folder = work_folder(spark, "test-flat")
    placed = write_ids(make_docs(odd_rows), folder, byte_tokenizer, 50256, ordinary=True, in_order=False)
    counted = scan_documents(placed.select("file"), f"{folder}/ids", 50256, block_ids=1000)
    assert Counter(map(tuple, counted.collect())) == Counter(
        (r["file"], r["document"], r["place"], r["n_ids"]) for r in placed.collect())
    assert placed.count() == len(odd_rows)


def test_best_fit_takes_the_tightest_window():
    lengths = np.random.default_rng(2).integers(1, 99, 400).tolist()
    places, used = best_fit(lengths, 100)
    rooms = []  # the same rule by a search through all windows
    for length in sorted(lengths, reverse=True):
        fitting = [r for r in rooms if r >= length]
        if fitting:
            rooms.remove(min(fitting))
        rooms.append((min(fitting) if fitting else 100) - length)
    filled = defaultdict(int)
    for (number, offset), length in sorted(zip(places, lengths)):
        assert offset == filled[number]
        filled[number] += length
    assert used == len(rooms) and sorted(100 - f for f in filled.values()) == sorted(rooms)


def test_packing_keeps_every_id(make_docs, odd_rows, word_tokenizer):
    sequences = pack_documents(make_docs(odd_rows), word_tokenizer, 1, window=64, group_ids=5000)
    parts = defaultdict(list)
    for r in packed_pieces(sequences).collect():
        parts[r["doc_id"]].append((r["start"], np.frombuffer(r["ids"], "<u4").tolist()))
    for doc_id in {d for d, _ in odd_rows}:
        texts = [t for d, t in odd_rows if d == doc_id]
        assert sorted(x for _, ids in parts[doc_id] for x in ids) == sorted(x for t in texts for x in expected_ids(word_tokenizer, t, 1))
    assert max(r["n_ids"] for r in sequences.collect()) == 64
    assert pack_documents(make_docs([]), word_tokenizer, 1).count() == 0
