"""Working through an inbox of uploaded workbooks as one job.

Files count in upload order: a purchase order or transfer may name the vendors
and products that earlier files bring in, but not those of later ones. Vendor
and product files are settled first, each addition keeping the turn of its file.
All orders and transfers are then checked together against the extended masters,
and those that name something of a later turn are refused.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storeflow import config
from storeflow.functions.text import name_key, trimmed
from storeflow.operators import catalog as ops
from storeflow.operators import purchasing
from storeflow.plans.catalog import ProductImport, master_tables
from storeflow.plans.forms import FormsRun
from storeflow.plans.purchasing import PurchaseImport, TransferImport
from storeflow.sources import sinks
from storeflow.sources.tables import Tables
from storeflow.sources.workbooks import field, form_files

FOLDERS = ("vendor", "product", "purchase_order", "transfer")
REJECT = ["file_path", "reason"]


def inbox_files(cells: DataFrame, users: DataFrame) -> DataFrame:
    """One row per file with its ``turn`` and its uploader's branch: that of
    the first user whose login equals the sender's, ignoring case; null without one."""
    logins = users.groupBy(name_key("user_name").alias("login")).agg(F.min_by("branch_id", "user_id").alias("branch_id"))
    files = form_files(cells.withColumn("submitter_branch_id", F.lit(None).cast("long")))
    return files.join(logins, name_key("submitted_by") == F.col("login"), "left").select(
        "file_path", "folder", "branch_id", F.struct("uploaded_at", "file_path").alias("turn"))


def _added_vendors(names: DataFrame, files: DataFrame, suppliers: DataFrame) -> DataFrame:
    """New supplier rows, each with the turn of the first file that names it."""
    named = names.join(files.select("file_path", "turn"), "file_path").select("turn", F.upper(trimmed(field(1))).alias("store_name"))
    rows, _ = ops.new_vendors(named.select(F.col("store_name").alias("value")), suppliers)
    return rows.join(named.groupBy("store_name").agg(F.min("turn").alias("turn")), "store_name")


def _too_early(asked: DataFrame, known: Column | str, added: DataFrame, key: Column | str, reason: str) -> DataFrame:
    """Files that ask (``file_path``, ``turn``, ``known``) for something that only a later file adds."""
    since = added.groupBy(F.col(key) if isinstance(key, str) else key).agg(F.min("turn").alias("since")).toDF("asked_key", "since")
    return asked.join(since, known == F.col("asked_key")).filter(F.col("since") > F.col("turn")) \
        .select("file_path", F.lit(reason).alias("reason")).distinct()


@sinks.stage_tables()
def inbox_import(spark: SparkSession, tables_dir: str, target: str | None = None, output_dir: str | None = None,
                 run_id: str | None = None, run_date: _dt.date = config.TRANSFER_RUN_DATE) -> DataFrame:
    """Import the vendor, product, purchase-order and transfer files of the inbox.

    Commits new vendors and products, purchase orders, transfers, their
    deliveries and the refused files with their reason as one run. Later runs
    into ``target`` know these vendors and products, continue the numbers and
    skip every file that a run has dealt with, so a rerun adds nothing. Returns
    one row per file of this run: whether it added anything, and how many vendors,
    products or document lines, and documents.
    """
    target = target or f"{sinks.output_root(spark, output_dir)}/inbox-{sinks.new_run_id()}"
    run_id = run_id or sinks.new_run_id()
    t = Tables(spark, tables_dir)
    cells = t.inbox_cells.filter(F.col("folder").isin(*FOLDERS))
    earlier = {name: sinks.earlier_rows(spark, target, name, run_id) for name in ("inbox_files", "po_head", "pt_line", "gdv_line")}
    if earlier["inbox_files"] is not None:
        cells = cells.join(earlier["inbox_files"].select("file_path"), "file_path", "left_anti")
    files = sinks.cut_lineage(spark, inbox_files(cells, t.app_users), "inbox-files", output_dir)
    senders = files.filter("branch_id IS NOT NULL")
    cells = cells.join(senders.select("file_path", F.col("branch_id").alias("submitter_branch_id")), "file_path")
    numbers = [rows.select(F.col(c).alias("trans_num")) for rows, c in (
        (earlier["po_head"], "po_number"), (earlier["pt_line"], "pt_number"), (earlier["gdv_line"], "gdv_number")) if rows is not None]
    taken = None
    for used in numbers:
        taken = used if taken is None else taken.union(used)
    run = FormsRun(spark, tables_dir, cells, taken=taken, store=True)
    run.extend_masters(target, run_id)

    vendors = sinks.cut_lineage(spark, _added_vendors(run.lines("vendor"), senders, run.t.supplier_master), "vendors", output_dir)
    imported = ProductImport(run, senders.select("file_path", "turn"))
    products = sinks.cut_lineage(spark, imported.rows, "products", output_dir)
    masters = master_tables(products) | {"suppliers": vendors.select("supplier_id", "store_name", "flag_active")}

    # What is asked for by name and stands in no master yet must come from an earlier file.
    turns = senders.select("file_path", "turn")
    lines = run.split.filter(F.col("folder").isin("purchase_order", "transfer") & (F.col("section") == "line")).join(turns, "file_path")
    orders = purchasing.po_headers(run.split).join(turns, "file_path")
    early = _too_early(lines, field(1), products.join(turns, "file_path"), "sku", "unknown_sku").unionByName(
        _too_early(orders, name_key("vendor"), vendors, name_key("store_name"), "unresolved"))
    early = sinks.cut_lineage(spark, early, "early-files", output_dir)
    later = FormsRun(spark, tables_dir, cells, done=early.select("file_path"), taken=taken, store=True)
    later.t = run.t
    for table, name in (("product_master", "products"), ("supplier_master", "suppliers")):
        later.extend_master(table, masters[name])
    bought, moved = PurchaseImport(later), TransferImport(later, run_date)
    transfers = sinks.cut_lineage(spark, moved.orders(), "transfers", output_dir)
    bought_lines = bought.lines()
    nobody = files.filter("branch_id IS NULL").select("file_path", F.lit("unknown_user").alias("reason"))
    refused = nobody
    for rejects in (imported.rejects, early, bought.rejects, moved.rejects):
        refused = refused.unionByName(rejects.select(*REJECT).distinct())

    added = vendors.select("turn.file_path", F.lit(None).cast("string").alias("document"))
    for rows, document in ((products, F.lit(None).cast("string")), (bought_lines, F.col("po_number")), (transfers, F.col("pt_number"))):
        added = added.unionByName(rows.select("file_path", document.alias("document")))
    counts = added.groupBy("file_path").agg(F.count(F.lit(1)).alias("lines"), F.countDistinct("document").alias("documents"))
    result = files.join(counts, "file_path", "left").select(
        "file_path", "folder", "branch_id", F.col("lines").isNotNull().alias("accepted"),
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("lines", "documents")])
    sinks.document_sink(spark, masters | {
        "po_head": bought.heads, "po_line": bought_lines, "pt_line": transfers, "gdv_line": moved.deliveries(transfers),
        "rejected_files": refused, "inbox_files": result}, target, run_id)
    return sinks.read_committed(spark, target, "inbox_files", result.schema).filter(F.col("run_id") == run_id).drop("run_id")
