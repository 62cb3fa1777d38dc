"""The corpus operators applied to whole tables, with digests in place of long results.

Each query takes ``(spark, tables_dir)`` and returns one row per row of its table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storeflow.llm import (
    bpe, contamination, embeddings, infilling, language, licenses, lines, packing, simhash, suffixes, url_rules,
)


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def held_out(doc_id: Column) -> Column:
    """A third of all documents, which no model learns from."""
    return F.crc32(doc_id.cast("string")) % 3 == 1


def embedding_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of vectors of one label with cosine 0.98 or more."""
    return embeddings.embedding_groups(_table(spark, tables_dir, "embeddings"))


def fingerprint_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints differ in 3 bits at most."""
    return simhash.simhash_groups(_table(spark, tables_dir, "documents"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The predicted language of every document, learned from two thirds of them."""
    documents = _table(spark, tables_dir, "documents")
    out = held_out(F.col("doc_id"))
    model = language.train_languages(documents.where(~out))
    return documents.select("doc_id", out.alias("held_out"), language.predicted_language(F.col("text"), model).alias("p")) \
        .select("doc_id", "held_out", "p.lang_pred", "p.score")


def repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines that it shares with an earlier one or repeats."""
    return lines.without_repeated_lines(_table(spark, tables_dir, "documents")) \
        .select("doc_id", "n_lines", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without passages of 400 bytes or more that occur twice."""
    return suffixes.without_repeats(_table(spark, tables_dir, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The words of every document that lie in a ten-word window of a benchmark item."""
    found = contamination.benchmark_hits(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))
    items = F.array_join(F.array_sort("items"), ",")
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(items, 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token ids of every document and the text they decode to, as digests."""
    return bpe.tokenized(_table(spark, tables_dir, "documents").select("doc_id", "text")).select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded_text", 256).alias("decoded_sha256"))


#: Verdict, host and path of the crawl's rules.
CRAWL_RULES = [("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/"),
               ("allow", "org", "/fr/")]


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The crawl rule that decides on every page."""
    return url_rules.judged_urls(_table(spark, tables_dir, "pages"), CRAWL_RULES) \
        .select("page_id", "host", "path", "rule", "verdict")


def page_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licence that each web page states or takes from the nearest folder above it."""
    path = F.concat(url_rules.url_host(F.col("url")), url_rules.url_path(F.col("url")))
    pages = _table(spark, tables_dir, "pages").select("page_id", path.alias("path"), "html")
    return licenses.licensed_files(pages, "page_id", "path", "html", speaks=F.lit(True))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sequences that hold every document's tokens, with a checksum of each."""
    return packing.sequences(_table(spark, tables_dir, "documents")).select(
        "doc_id", "start", F.col("length").cast("long"), F.crc32("token_ids").alias("ids_crc32"), "doc_tokens", "sequence_id",
        F.lit(0).cast("long").alias("offset"))


def infilling_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document rearranged for infilling and taken apart again, as digests."""
    parts = F.col("infilling")
    return infilling.rearranged(_table(spark, tables_dir, "documents").select("doc_id", "text")).select(
        "doc_id", parts["n"].alias("n"), parts["form"].alias("form"),
        F.char_length(parts["prefix"]).cast("long").alias("prefix_chars"),
        F.char_length(parts["middle"]).cast("long").alias("middle_chars"), F.sha2(parts["output"], 256).alias("output_sha256"),
        F.sha2(infilling.restored(parts["output"], parts["form"]), 256).alias("restored_sha256"))
