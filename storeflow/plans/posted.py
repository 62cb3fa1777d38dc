"""What committed posting runs hold: their documents line by line, and the flags of the lines they posted."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storeflow import config
from storeflow.plans import sales
from storeflow.sources import sinks
from storeflow.sources.tables import Tables

LINE_KEYS = "sales_date date, branch_id long, location_id long, customer_location_id long, outlet_name string, " \
            "pos_product_id string, product_id long"
#: Per document type: its line table, number, the number it follows, the columns of its own and its parent's line id,
#: and its price with that column's type.
DOCUMENTS = {
    "SO": ("so_line", "so_number", None, "so_line_id", None, "price decimal(18,2)"),
    "DO": ("do_line", "do_number", "so_number", "do_line_id", "so_line_id", None),
    "GDV": ("gd_line", "gd_number", "ref_number", "gd_line_id", "do_line_id", "unit_cost double"),
    "INV": ("inv_line", "inv_number", "gd_number", "inv_line_id", "gd_line_id", "price decimal(18,2)"),
}
#: Head and line status of documents that no later document closes.
OPEN = {"SO": (config.SO_HEAD_STATUS, config.SO_LINE_STATUS), "INV": (config.INV_HEAD_STATUS, config.INV_LINE_STATUS)}


def posted_documents(spark: SparkSession, target: str) -> DataFrame:
    """Every document line of the committed posting runs in ``target``, with
    the line it was made from and the statuses that the run left it with."""
    updates = sinks.read_committed(spark, target, "status_updates", T.StructType.fromDDL(
        "doc_line_id long, doc_type string, trans_num string, head_status int, line_status int")) \
        .select("doc_type", F.col("doc_line_id").alias("line_id"), "head_status", "line_status")
    out = None
    for kind, (table, number, follows, own, parent, price) in DOCUMENTS.items():
        columns = [f"{number} string", f"{own} long", LINE_KEYS, "qty decimal(18,6)"]
        columns += [f"{follows} string"] * bool(follows) + [f"{parent} long"] * bool(parent) + [price] * bool(price)
        lines = sinks.read_committed(spark, target, table, T.StructType.fromDDL(", ".join(columns)))
        rows = lines.select(
            F.lit(kind).alias("doc_type"), F.col(number).alias("trans_num"),
            (F.col(follows) if follows else F.lit(None).cast("string")).alias("ref_num"),
            *T.StructType.fromDDL(LINE_KEYS).names, F.col(own).alias("line_id"),
            (F.col(parent) if parent else F.lit(None).cast("long")).alias("parent_line_id"), "qty",
            (F.col(price.split()[0]) if price else F.lit(0)).cast("double").alias("price"))
        if kind in OPEN:
            rows = rows.withColumns(dict(zip(("head_status", "line_status"), map(F.lit, OPEN[kind]))))
        else:
            rows = rows.join(updates, ["doc_type", "line_id"])
        out = rows if out is None else out.unionByName(rows)
    return out.select("doc_type", "trans_num", "ref_num", *T.StructType.fromDDL(LINE_KEYS).names, "line_id", "parent_line_id",
                      "qty", "price", "head_status", "line_status")


def sales_posting_documents(spark: SparkSession, tables_dir: str, target: str | None = None,
                            output_dir: str | None = None) -> DataFrame:
    """Post all pending sales and return the committed documents line by line."""
    target = target or f"{sinks.output_root(spark, output_dir)}/documents-{sinks.new_run_id()}"
    sales.sales_posting(spark, tables_dir, output_dir, target=target)
    return posted_documents(spark, target)


def replayed_flags(spark: SparkSession, staged: DataFrame, target: str) -> DataFrame:
    """The posted flag of every staged line as the ledgers of committed runs give it."""
    ledger = sinks.read_committed(spark, target, "posted_lines", T.StructType([T.StructField("id", T.LongType())])) \
        .select("id").withColumn("_posted", F.lit(True))
    found = F.coalesce("_posted", F.lit(False))
    return staged.select("id", "is_sync").join(ledger, "id", "left").select(
        "id", found.alias("in_ledger"), F.when(found, True).otherwise(F.col("is_sync")).alias("is_sync"))


def posted_ledger_replay(spark: SparkSession, tables_dir: str, target: str | None = None,
                         output_dir: str | None = None) -> DataFrame:
    """Post all pending sales, rebuild the posted flags from the ledger alone
    and set them beside those that marking whole store-days gives. Lines whose
    flags differ are written as a report."""
    root = sinks.output_root(spark, output_dir)
    target = target or f"{root}/documents-{sinks.new_run_id()}"
    sales.sales_posting(spark, tables_dir, output_dir, target=target)
    marked = sales.mark_synced(spark, tables_dir, write_ledger=False, start_date=None, end_date=None) \
        .withColumnRenamed("is_sync", "marked")
    flags = sinks.written(spark, replayed_flags(spark, Tables(spark, tables_dir).staged_lines, target).join(marked, "id"),
                          "posted-flags", output_dir)
    sinks.write_table(flags.filter(~F.equal_null("is_sync", "marked")), f"{root}/reports/posted_flags-{sinks.new_run_id()}")
    return flags
