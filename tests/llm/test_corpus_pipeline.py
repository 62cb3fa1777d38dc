"""Stages of the corpus pipeline on a few documents made up here."""

from __future__ import annotations

import os

import corpus_pipeline


def test_documents_without_language_labels_stay(spark, monkeypatch, tmp_path):
    (tmp_path / "byte_bpe_multi_50k.tiktoken").write_text("YQ== 0\n")
    monkeypatch.setitem(os.environ, "TOKENIZER_DIR", str(tmp_path))
    docs = spark.createDataFrame([(1, "A clean text", None), (2, "12 ?!", None), (3, "Été", None), (4, None, None)],
                                 "doc_id long, text string, lang string")
    assert {r["doc_id"] for r in corpus_pipeline.known_language(spark, docs, "").collect()} == {1, 3}


def test_different_texts_stay_whatever_their_ids(spark):
    texts = ["one text about a house", "quite another one on ships", "the third is short", "and a last text of words"]
    rows = [(1, texts[0]), (1, texts[1]), (None, texts[2]), (None, texts[3]), (2, texts[0]), (None, texts[0]), (1, texts[0])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = sorted(tuple(r) for r in corpus_pipeline.distinct_documents(spark, docs, "").fillna(0).collect())
    assert found == sorted([(1, texts[0]), (1, texts[1]), (0, texts[2]), (0, texts[3])])


# Documents without ids or with a shared one, and columns that stages might use themselves.
SCHEMA = "doc_id long, text string, lang string, n_chars int, found string, place string"


def row(doc_id, text):
    return doc_id, text, None, None if text is None else len(text), "f", "p"


def test_lines_are_cut_whatever_the_ids(spark):
    footer = "the same closing line stands below every one of them"
    rows = [row(3, f"first text of all\n{footer}"), row(None, f"second text of all\n{footer}"), row(3, f"third text\n{footer}"), row(1, footer),
            row(4, None)]
    found = corpus_pipeline.distinct_lines(spark, spark.createDataFrame(rows, SCHEMA), "").collect()
    assert sorted((tuple(r) for r in found), key=str) == sorted((
        row(3, "first text of all"), row(None, "second text of all"), row(3, "third text"), row(1, footer), row(4, None)), key=str)
    bare = spark.createDataFrame([(1, "a line of text\na line of text")], "doc_id long, text string")
    assert [tuple(r) for r in corpus_pipeline.distinct_lines(spark, bare, "").collect()] == [(1, "a line of text")]


def test_each_document_is_judged_by_its_own_text(spark, tmp_path):
    leak = "one two three four five six seven eight nine ten"
    spark.createDataFrame([("q", leak)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = [row(1, f"see {leak} there"), row(1, "clean"), row(None, leak), row(None, "clean too"), row(2, None)]
    found = corpus_pipeline.unleaked_documents(spark, spark.createDataFrame(rows, SCHEMA), str(tmp_path)).collect()
    assert sorted(map(tuple, found), key=str) == sorted((row(1, "clean"), row(None, "clean too"), row(2, None)), key=str)


def test_whole_pipeline(spark, tmp_path):
    rows = [row(1, "the house of the green night is here"), row(2, "the house of the green night is here"), row(None, "?"), row(5, "ships sail at dawn")]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    found = {r["doc_id"]: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert found.keys() == {1, 5} and all(r["round_trip"] and r["token_ids"] and r["found"] == "f" for r in found.values())
