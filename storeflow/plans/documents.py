"""Writing document sets as committed runs, and reading them back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeflow.sources import sinks
from storeflow.sources.tables import Tables

HEAD_FIELDS = ["doc_type", "trans_num", "ref_num", "trans_date", "branch_id", "location_id", "dest_branch_id",
               "dest_location_id", "customer_id", "supplier_id", "delivery_type", "head_status", "created_by"]
LINE_FIELDS = ["doc_line_id", "line_no", "product_id", "qty", "price", "line_status"]
VISIBLE = ["doc_line_id", "doc_type", "trans_num", "ref_num", "trans_date", "branch_id", "location_id",
           "product_id", "qty", "price", "head_status", "line_status"]


def split_documents(lines: DataFrame) -> dict[str, DataFrame]:
    """Split document lines (head fields repeated) into head, line and link
    tables. A head is keyed by a hash of all its fields, so lines whose
    repeated head fields disagree keep their own head and nothing is lost."""
    key = F.sha2(F.to_json(F.struct(*HEAD_FIELDS)), 256)
    keyed = lines.withColumn("head_key", key)
    return {
        "doc_head": keyed.select("head_key", *HEAD_FIELDS).dropDuplicates(["head_key"]),
        "doc_line": keyed.select("head_key", *LINE_FIELDS),
        "doc_link": keyed.filter(F.col("ref_num").isNotNull())
        .select("doc_type", "trans_num", "ref_num").distinct(),
    }


def read_documents(spark: SparkSession, target: str, schemas: dict | None = None) -> DataFrame:
    """Document lines of every committed run, head fields joined back."""
    schemas = schemas or {}
    heads = sinks.read_committed(spark, target, "doc_head", schemas.get("doc_head"))
    lines = sinks.read_committed(spark, target, "doc_line", schemas.get("doc_line"))
    return lines.join(heads, ["run_id", "head_key"])


def document_sink(spark: SparkSession, tables_dir: str, run_id: str = "documents-1",
                  target: str | None = None, output_dir: str | None = None) -> DataFrame:
    """Write ``erp_docs`` as one all-or-nothing run (head, line and link
    tables under the run id, commit marker last) and return what a reader
    of committed runs sees. Rerunning with the same run id replaces that
    run's partitions, so nothing appears twice."""
    target = target or f"{sinks.output_root(spark, output_dir)}/documents-{sinks.new_run_id()}"
    tables = split_documents(Tables(spark, tables_dir).erp_docs)
    sinks.document_sink(spark, tables, target, run_id)
    schemas = {k: v.schema for k, v in tables.items()}
    return read_documents(spark, target, schemas).select(*VISIBLE)
