"""Texts rearranged for infilling, against a plain rebuild with a regular expression."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from storeflow.llm import infilling
from storeflow.llm import queries
from tests.conftest import data_dir

UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")
ODD_TEXTS = [None, "", " ", "\t\n ", "word", " word ", "a b", "漢字 かな\x0bé\x1c x\x85y　z  ", "a" * 40_000, "ab \n" * 9_000,
             "holds <M> already", "1234567 ", "12345678", "1234567 x", "\x08\x0e\x1f !"]


def expected(doc_id: object, text: str | None) -> tuple:
    text = text or ""
    units = UNIT.findall(text)
    digest = hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    draws = [int(digest[8 * i:8 * i + 8], 16) for i in range(4)]
    start, stop = sorted(draw % (len(units) + 1) for draw in draws[:2])
    prefix, middle, suffix = "".join(units[:start]), "".join(units[start:stop]), "".join(units[stop:])
    if not text or re.search("<[PSM]>", text) or draws[2] % 100 >= 50:
        return "plain", text, len(units), None, None
    if draws[3] % 100 < 80:
        return "spm", f"<S>{suffix}<P>{prefix}<M>{middle}", len(units), prefix, middle
    return "psm", f"<P>{prefix}<S>{suffix}<M>{middle}", len(units), prefix, middle


def test_texts_equal_a_plain_rebuild_and_are_restored(spark):
    rng = random.Random(3)
    texts = ODD_TEXTS + ["".join(rng.choice("ab é漢\t\n ") for _ in range(rng.randint(0, 40))) for _ in range(600)]
    rows = [(i if i % 50 else None, text, "kept", 7) for i, text in enumerate(texts * 2)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, infilling string, n int")
    found = infilling.rearranged(documents).withColumn("again", infilling.restored(F.col("infilling.output"), F.col("infilling.form")))
    forms = set()
    for row in found.collect():
        assert tuple(row["infilling"]) == expected(row["doc_id"], row["text"]), repr(row["text"])[:80]
        assert row["again"] == (row["text"] or "") and row["n"] == 7
        forms.add(row["infilling"]["form"])
    assert forms == {"plain", "psm", "spm"} and found.count() == len(rows)
    assert infilling.rearranged(documents.limit(0)).count() == 0


def test_blocks_and_slices_change_nothing(monkeypatch):
    texts = pa.array([t for t in ODD_TEXTS if t is None or len(t) < 99] * 3)
    numbers = np.arange(len(texts)) * 7919
    whole = infilling._cuts(texts, numbers, numbers[::-1])
    monkeypatch.setattr(infilling, "BLOCK", 8)
    for a, b in zip(whole, infilling._cuts(texts, numbers, numbers[::-1])):
        assert a.tolist() == b.tolist()
    for a, b in zip(whole, infilling._cuts(texts.slice(5), numbers[5:], numbers[::-1][5:])):
        assert a.tolist()[5:] == b.tolist()


def test_digests_of_the_odd_documents(spark):
    folder = data_dir("odd")
    texts = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()}
    for row in queries.infilling_texts(spark, folder).collect():
        form, output, n, prefix, middle = expected(row["doc_id"], texts[row["doc_id"]])
        assert (row["form"], row["n"]) == (form, n)
        assert (row["prefix_chars"], row["middle_chars"]) == (None if prefix is None else len(prefix), None if middle is None else len(middle))
        assert row["output_sha256"] == hashlib.sha256(output.encode()).hexdigest()
        assert row["restored_sha256"] == hashlib.sha256((texts[row["doc_id"]] or "").encode()).hexdigest()
