"""Encoding equals that of an independent tokenizer; decoding gives the text back."""

from __future__ import annotations

import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
import tiktoken

from storeflow.llm import bpe, known_pieces

ODD_TEXTS = ["", " ", "it's  a\ttest\n\n  ", "naïve Übergröße 漢字 🙂", "x" * 9000, "-" * 700, "  　\x1c\x85x",
             "½ ² 007 <|endoftext|>", "ab" * 3000, "́‍", "A'S we'll I'd"]


def encoded(codec, text):
    return codec.encode(pa.array([text]))[0].tolist()


@pytest.fixture(scope="module")
def codec():
    return bpe.Codec(bpe.parse_ranks(bpe.read_ranks()))


@pytest.fixture(scope="module")
def independent(codec):
    return tiktoken.Encoding("independent", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=codec.ranks, special_tokens={})


def test_encoding_equals_an_independent_one(codec, independent):
    rng = random.Random(5)
    letters = ["abcdest ", "éàßñ 'tsl", "0 9½\n\t ", "-=_#!", "漢字🙂　"]
    texts = ODD_TEXTS + ["".join(rng.choice(rng.choice(letters)) for _ in range(rng.randint(1, 60))) for _ in range(3000)]
    for text in texts:
        assert encoded(codec, text) == independent.encode_ordinary(text), repr(text[:80])


def test_tables_that_overflow_change_nothing(independent, monkeypatch):
    monkeypatch.setattr(bpe, "KEPT", 16)
    monkeypatch.setattr(known_pieces, "KEPT", 400)
    monkeypatch.setattr(bpe, "LOOKAHEAD", 40)
    small = bpe.Codec(bpe.parse_ranks(bpe.read_ranks()))
    for text in ODD_TEXTS + ["several invented wordings overflowing the littlest tables " * 3]:
        assert encoded(small, text) == independent.encode_ordinary(text), repr(text[:80])


def test_the_steps_of_many_different_pieces_are_kept(independent):
    """Made-up steps stand for those of some megabytes of text."""
    own = bpe.Codec(independent._mergeable_ranks)
    own.arcs.update((-i, (0, 0)) for i in range(1, 300_000))
    assert encoded(own, " ertionenwhing") == independent.encode_ordinary(" ertionenwhing")
    assert len(own.arcs) > 299_999


def test_characters_spread_over_groups_decode_whole(codec):
    ids = encoded(codec, "漢字🙂é")
    assert "".join(codec.decode_stream([i] for i in ids)) == "漢字🙂é"
    assert "".join(codec.decode_stream([[codec.ranks[b"\xf0"]], [codec.ranks[b"a"]]])) == "�a"


def test_texts_decode_together_without_a_copy_in_python(codec):
    texts = ["漢字 é", "", "several made up words " * 50_000]
    ids, bounds = codec.encode(pa.array(texts))
    tracemalloc.start()
    found = codec.decode(ids, bounds)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found.to_pylist() == texts
    assert peak < len(texts[-1]) / 10
    broken = np.array([codec.ranks[b"\xf0"], codec.ranks[b"a"]])
    assert codec.decode(broken, np.array([0, 1, 2])).to_pylist() == ["\ufffd", "a"]
    with pytest.raises(IndexError):
        codec.decode(np.array([len(codec.ranks)]), np.array([0, 1]))


def test_documents_round_trip(spark):
    rows = [(i, text, "kept") for i, text in enumerate([None, *ODD_TEXTS])]
    documents = spark.createDataFrame(rows, "doc_id long, text string, token_ids string")
    found = bpe.tokenized(documents).orderBy("doc_id").collect()
    assert [r["decoded_text"] for r in found] == [r[1] or "" for r in rows]
    assert found[0]["token_ids"] == [] and found[0]["doc_id"] == 0
    assert bpe.tokenized(documents.limit(0)).count() == 0
