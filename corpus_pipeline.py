"""The corpus pipeline: documents in, token ids of clean and distinct text out.

Each stage takes ``(spark, docs, tables_dir)`` and returns what it keeps; the
result is written and read again before the next stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeflow.llm import bpe, contamination, language, lines, simhash
from storeflow.llm.queries import held_out
from storeflow.sources.sinks import cut_lineage


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents whose language can't be told: those without letters.

    Of a trained model only the result ``und`` leads to rejection, which it
    gives for texts without letters; any language it names is kept, however low
    the score. Where no document has a language to learn from, the letters alone decide.
    """
    model = language.train_languages(docs.where(~held_out(F.col("doc_id"))))
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    return docs.where(language.predicted_language(F.col("text"), model)["lang_pred"] != language.UNKNOWN)


def _in_order(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Each row as ``doc``, its ``text`` and its ``place``, which no other row has: by id, rows without one last."""
    rows = cut_lineage(spark, docs.select(F.struct("*").alias("doc"), F.monotonically_increasing_id().alias("row")), "numbered-documents")
    place = F.struct(F.col("doc.doc_id").isNull().alias("unnamed"), "doc.doc_id", "row")
    return rows.select("doc", "doc.text", place.alias("place"))


def distinct_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cuts repeated lines, also of documents that share an id or have none. A
    document of nothing but lines that others keep goes."""
    rest = F.col("doc").dropFields("text") if len(docs.columns) > 1 else F.struct(F.lit(0).alias("nothing"))
    cut = lines.without_repeated_lines(_in_order(spark, docs).withColumn("doc", rest), id_column="place")
    changed = {"text": F.col("text"), "n_chars": F.length("text").cast(dict(docs.dtypes).get("n_chars", "long"))}
    return cut.where((F.col("n_removed") == 0) | F.col("text").rlike(r"\S")) \
        .select(*[changed.get(c, F.col("doc")[c]).alias(c) for c in docs.columns])


def distinct_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near copies; one without an id only if none has one."""
    numbered = _in_order(spark, docs)
    groups = simhash.simhash_groups(numbered, id_column="place")
    kept = groups.where("place.row = component_id.row").select("place.row")
    return numbered.join(kept, F.col("place.row") == kept["row"], "left_semi").select("doc.*")


def unleaked_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents whose own text holds a window of a benchmark item."""
    hits = contamination.benchmark_hits(docs.select(F.struct("*").alias("doc"), "text"),
                                        spark.read.parquet(f"{tables_dir}/benchmark.parquet"), id_column="doc")
    return hits.where("n_hit = 0").select("doc.*")


def encoded_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Adds the token ids and whether they decode to the text."""
    return bpe.tokenized(docs).withColumn("round_trip", F.col("decoded_text").eqNullSafe(F.coalesce("text", F.lit("")))) \
        .drop("decoded_text")


STAGES = [
    ("language", known_language),
    ("lines", distinct_lines),
    ("near copies", distinct_documents),
    ("benchmark leaks", unleaked_documents),
    ("tokens", encoded_documents),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents after all stages."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = cut_lineage(spark, stage(spark, docs, tables_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
