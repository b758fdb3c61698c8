"""Packing against the tokenizer itself and against exhaustive search."""

import itertools
import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from loanstar.llm.packing import WORD_VOCABULARY, WordTokens, pack_documents, plan_sequences


@pytest.fixture(scope="module")
def description():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], WORD_VOCABULARY), encoding="utf-8") as file:
        return file.read()


def _library_ids(description, text):
    tokenizer = Tokenizer.from_str(description)
    tokenizer.encode_special_tokens = True
    return tokenizer.encode(text, add_special_tokens=False).ids


def test_words_are_encoded_as_whole_texts_are(description):
    # made-up text with signs, odd white space, combining marks and the names of special tokens
    texts = ["Don't  stop, we'll\tgo\x1c on. É é क़ Σ ½ 12.", "<|endoftext|> a<|startoftext|>b\n\n c", "", "中文。 " * 3, "x" * 5000]
    coder = WordTokens(description)
    for _ in range(2):
        assert [np.frombuffer(ids, "<u4").tolist() for ids in coder.encode(texts)] == [_library_ids(description, t) for t in texts]


def test_a_word_is_encoded_once_for_all_its_forms(description):
    texts = ["harbour Harbour, HARBOUR! (harbour) harbour***", "Élan élan. don't \u201cHARBOUR HARBOUR?! İzmir ΣΑΣ", "µ ÿ Ÿ ß ẞ Ñandú..."]
    coder, met = WordTokens(description), []
    encode_words = coder._encode_words
    coder._encode_words = lambda words: met.extend(words) or encode_words(words)
    for text in texts:
        assert np.frombuffer(coder.encode([text])[0], "<u4").tolist() == _library_ids(description, text)
    assert sorted(met) == sorted({"harbour", "élan", "ÿ", "ß", "ñandú"})


def _places(counts, size):
    """Sequence and offset of each document of the plan, and its length."""
    out = []
    plan = plan_sequences(counts, size).tolist()
    for length, number in counts.items():
        rows = [r for r in plan if r[0] == length]
        for rank in range(number):
            _, first, per, sequence, offset = max((r for r in rows if r[1] <= rank), key=lambda r: r[1])
            out.append((sequence + (rank - first) // per, offset + (rank - first) % per * length, length))
    return sorted(out)


def _best_fit(counts, size):
    """Room of each sequence when documents are placed one by one."""
    rooms = []
    for length in sorted(counts, reverse=True):
        for _ in range(counts[length]):
            fitting = [r for r in rooms if r >= length]
            room = min(fitting, default=size)
            if fitting:
                rooms.remove(room)
            rooms.append(room - length)
    return sorted(rooms)


def test_a_word_is_looked_up_once_however_often_texts_have_it(description):
    class Counted(dict):
        lookups = 0

        def __getitem__(self, word):
            self.lookups += 1
            return super().__getitem__(word)

    coder = WordTokens(description)
    coder.recent = Counted(coder.recent)
    texts = ["to be, or not to be\n" * 500, "", "not to be " * 500]
    assert [np.frombuffer(ids, "<u4").tolist() for ids in coder.encode(texts)] == [_library_ids(description, t) for t in texts]
    assert coder.recent.lookups < 20


def test_plan_is_that_of_best_fit_one_by_one():
    rng = np.random.default_rng(1)
    for _ in range(200):
        size = int(rng.integers(1, 40))
        counts = {int(n): int(rng.integers(1, 30)) for n in rng.integers(1, size + 1, rng.integers(0, 12))}
        rooms = []
        for _, places in itertools.groupby(_places(counts, size), lambda p: p[0]):
            end = 0
            for _, offset, length in places:
                assert offset == end
                end += length
            rooms.append(size - end)
        assert sorted(rooms) == _best_fit(counts, size)


def test_documents_come_back_from_their_sequences(spark, made_up_documents, description):
    # repeated rows, a row without doc_id, and columns whose names the operator uses itself
    rows = [*made_up_documents, (3, "same id"), (3, "same id"), (None, "no id")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as length", "'x' as sequence_id", "2 as task").repartition(3)
    packed = pack_documents(docs, size=64).collect()
    sequences = {}
    for row in sorted(packed, key=lambda r: (r.sequence_id, r.offset)):
        assert row.offset == sequences.get(row.sequence_id, 0)
        sequences[row.sequence_id] = row.offset + row.length
        assert len(row.token_ids) == 4 * row.length
    assert max(sequences.values()) <= 64
    assert len(sequences) <= 1.02 * sum(sequences.values()) / 64 + 1
    texts = {}
    for row in sorted(packed, key=lambda r: r.piece):
        if row.doc_id not in (3, None):
            texts[row.doc_id] = texts.get(row.doc_id, b"") + row.token_ids
    assert {d: np.frombuffer(ids, "<u4").tolist() for d, ids in texts.items()} == {
        d: [*_library_ids(description, t or ""), 0] for d, t in made_up_documents if d != 3
    }
    assert sum(r.piece == 0 for r in packed) == len(rows)
    assert pack_documents(docs.limit(0), size=64).count() == 0
