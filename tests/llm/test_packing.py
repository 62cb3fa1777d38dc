"""Packed sequences, against the tokenizer applied to whole texts."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from storeflow.llm import known_pieces, packing, queries
from tests.conftest import data_dir

ODD_TEXTS = [None, "", "  \n", "one", "It's 12 o'clock, ΑΣ ΣΑΣ İi x　y\x1cz", "é ́e", "<|endoftext|> <|startoftext|>",
             "漢字かな交じり文" * 400, "words and more " * 3000, "x" * 5000, "a\x0bb\x0cc\x85d"]


@pytest.fixture(scope="module")
def tokenizer():
    found = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    found.encode_special_tokens = True
    return found


def check(tokenizer, text, pieces, longest=2048):
    ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
    at = 0
    for piece in sorted(pieces, key=lambda p: p["start"]):
        assert piece["start"] == at and piece["doc_tokens"] == len(ids)
        assert piece["length"] <= longest and piece["length"].bit_count() == 1
        assert np.frombuffer(piece["token_ids"], "<u4").tolist() == ids[at:at + piece["length"]]
        at += piece["length"]
    assert at == len(ids)


@pytest.mark.parametrize("longest", [2048, 8])
def test_sequences_hold_each_token_once(spark, tokenizer, longest):
    texts = ODD_TEXTS * 2
    rows = [(i, text, "clash") for i, text in enumerate(texts)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, length string").repartition(3)
    vocabulary = packing.read_vocabulary()
    packed = packing.sequences(documents, vocabulary, longest=longest).collect()
    for i, text in enumerate(texts):
        check(tokenizer, text, [p for p in packed if p["doc_id"] == i], longest)
    assert len({p["sequence_id"] for p in packed}) == len(packed)
    ranges = {}
    for p in packed:
        ranges.setdefault(p["length"], []).append(p["sequence_id"])
    spans = sorted((length, min(ids), max(ids)) for length, ids in ranges.items())
    assert all(a[2] < b[1] for a, b in zip(spans, spans[1:]))
    assert packing.sequences(documents.limit(0), vocabulary).count() == 0


def test_a_small_word_table_changes_nothing(tokenizer, monkeypatch):
    monkeypatch.setattr(known_pieces, "KEPT", 4)
    ids, bounds = packing.Words(packing.read_vocabulary()).encode(pa.array(["skip", *ODD_TEXTS]).slice(1), 1)
    for text, start, stop in zip(ODD_TEXTS, bounds, bounds[1:]):
        assert ids[start:stop].tolist() == tokenizer.encode(text or "", add_special_tokens=False).ids + [1]


def test_repeated_and_missing_ids_are_packed_separately(spark):
    documents = spark.createDataFrame([(1, "same text"), (1, "same text"), (None, "a"), (None, "b")], "doc_id int, text string")
    packed = packing.sequences(documents)
    assert packed.agg(F.sum("length")).first()[0] == 3 + 3 + 2 + 2
    assert packed.schema["doc_id"].dataType.simpleString() == "int"


def test_buckets_hold_one_length_each(spark, out_dir):
    packed = packing.sequences(spark.createDataFrame([(1, "some words " * 50), (2, "few")], "doc_id long, text string"))
    packing.write_buckets(packed, f"{out_dir}/buckets")
    assert {name for name in os.listdir(f"{out_dir}/buckets") if "=" in name} == {
        f"length={r['length']}" for r in packed.select("length").distinct().collect()}
    read = spark.read.parquet(f"{out_dir}/buckets")
    assert read.where(F.octet_length("token_ids") != 4 * F.col("length")).count() == 0 and read.count() == packed.count()


def test_checksums_of_the_odd_documents(spark, tokenizer):
    folder = data_dir("odd")
    pieces = {}
    for p in queries.packed_documents(spark, folder).collect():
        pieces.setdefault(p["doc_id"], []).append(p)
    for row in spark.read.parquet(f"{folder}/documents.parquet").collect():
        ids = np.array(tokenizer.encode(row["text"] or "", add_special_tokens=False).ids + [1], "<u4")
        for p in pieces[row["doc_id"]]:
            assert p["ids_crc32"] == zlib.crc32(ids[p["start"]:p["start"] + p["length"]].tobytes())
        assert sum(p["length"] for p in pieces[row["doc_id"]]) == len(ids)
