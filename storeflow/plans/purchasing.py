"""Purchase-order and stock-transfer import jobs."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeflow import config
from storeflow.operators import purchasing as ops
from storeflow.plans.forms import FormsRun, cells_from_workbooks
from storeflow.sources import sinks


def sheet_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Header and line rows of every uploaded form."""
    return FormsRun(spark, tables_dir).split


def unknown_skus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchase-order and transfer lines with SKUs the master does not know."""
    run = FormsRun(spark, tables_dir)
    return ops.unknown_skus(run.split, run.t.product_master)


def duplicate_skus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchase-order lines whose SKU repeats in their file."""
    return ops.duplicate_skus(FormsRun(spark, tables_dir).split)


def fx_rate_asof(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exchange rate in force on each purchase-order date."""
    run = FormsRun(spark, tables_dir)
    h = ops.po_headers(run.split).select("file_path", "po_date", "currency")
    return ops.fx_rate_asof(h, run.t.fx_rates).select("file_path", "po_date", "currency", "rate", "rate_missing")


def po_resolve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Branch, vendor and product ids of each purchase-order line."""
    run = FormsRun(spark, tables_dir)
    t = run.t
    return ops.po_resolve(run.split, t.stock_locations, t.supplier_master, t.product_master)


def po_line_pricing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Net and VAT-inclusive totals of purchase-order lines."""
    return ops.po_line_pricing(FormsRun(spark, tables_dir).split)


def po_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per purchase-order file totals."""
    return ops.po_totals(ops.po_line_pricing(FormsRun(spark, tables_dir).split))


class PurchaseImport:
    """The checks of purchase-order forms and the orders of those that pass."""

    def __init__(self, run: FormsRun):
        t = run.t
        self.run = run
        self.rejects = sinks.cut_lineage(
            run.spark, ops.po_rejects(run.split, t.product_master, t.stock_locations, t.supplier_master),
            "po-rejects")
        files = run.headers("purchase_order").select("file_path")
        self.pricing = ops.po_line_pricing(run.split)
        with_lines = self.pricing.select("file_path").distinct()
        self.accepted = (files.join(self.rejects.select("file_path"), "file_path", "left_anti")
                         .join(with_lines, "file_path", "left_semi"))
        self.resolve = ops.po_resolve(run.split, t.stock_locations, t.supplier_master, t.product_master)
        totals = ops.po_totals(self.pricing)
        self.heads = sinks.cut_lineage(run.spark, ops.purchase_orders(
            self.accepted, run.split, t.fx_rates, self.resolve, totals, run.last_numbers), "po-heads")

    def lines(self) -> DataFrame:
        return (self.pricing.join(self.accepted, "file_path", "left_semi")
                .join(self.resolve.select("file_path", "sheet_row", "product_id"), ["file_path", "sheet_row"])
                .join(self.heads, "file_path")
                .select("po_number", "file_path", "sheet_row", "po_date", "supplier_id", "branch_id", "currency",
                        "rate", "rate_missing", "product_id", "qty", "price", "vat", "line_total",
                        F.col("grand_total").cast("decimal(18,6)").alias("head_total"),
                        F.lit(config.PO_LINE_STATUS).alias("line_status")))


def _used(lines: DataFrame | None, number: str) -> tuple[DataFrame | None, DataFrame | None]:
    """Files and document numbers of earlier runs."""
    if lines is None:
        return None, None
    return lines.select("file_path"), lines.select(F.col(number).alias("trans_num")).distinct()


@sinks.stage_tables()
def purchase_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Numbered purchase-order heads of accepted files."""
    return sinks.written(spark, PurchaseImport(FormsRun(spark, tables_dir, store=True)).heads, "purchase-orders")


@sinks.stage_tables()
def purchase_order_import(spark: SparkSession, tables_dir: str, upload_dir: str | None = None,
                          target: str | None = None, output_dir: str | None = None,
                          run_id: str | None = None) -> DataFrame:
    """Import purchase-order forms.

    Cells come from the workbooks in ``upload_dir`` when given (decoded on
    the executors), else from the ``form_cells`` table. Rejected files are
    written with row and reason; accepted files become heads and lines
    committed as one run under ``target``. Files already imported by an
    earlier committed run in ``target`` are skipped, so a rerun creates no
    second order, and its numbers are not given again. Returns this run's lines
    as read back.
    """
    root = sinks.output_root(spark, output_dir)
    target = target or f"{root}/purchase_orders-{sinks.new_run_id()}"
    run_id = run_id or sinks.new_run_id()
    cells = cells_from_workbooks(spark, upload_dir, "purchase_order", root, run_id)
    heads = sinks.earlier_rows(spark, target, "po_head", run_id)
    imp = PurchaseImport(FormsRun(spark, tables_dir, cells, *_used(heads, "po_number"), store=True))
    lines = imp.lines()
    sinks.document_sink(spark, {"po_head": imp.heads, "po_line": lines, "rejected_files": imp.rejects},
                        target, run_id)
    out = sinks.read_committed(spark, target, "po_line", lines.schema).filter(F.col("run_id") == run_id)
    return out.drop("run_id")


# --- transfers --------------------------------------------------------------


class TransferImport:
    """The checks of transfer forms and the documents of those that pass."""

    def __init__(self, run: FormsRun, run_date=config.TRANSFER_RUN_DATE):
        t = run.t
        self.run = run
        self.run_date = run_date
        self.headers = ops.transfer_headers(run.split, run.files)
        self.endpoints = ops.transfer_endpoints(self.headers, t.stock_locations)
        self.endpoints = sinks.cut_lineage(run.spark, self.endpoints, "transfer-endpoints")
        self.rejects = sinks.cut_lineage(
            run.spark, ops.transfer_rejects(run.split, self.headers, self.endpoints, t.product_master),
            "transfer-rejects")
        lines = run.lines("transfer").select("file_path", "sheet_row", "fields")
        self.accepted_lines = lines.join(self.rejects.select("file_path"), "file_path", "left_anti")

    def orders(self) -> DataFrame:
        return ops.transfer_orders(self.accepted_lines, self.headers, self.endpoints, self.run.t.product_master,
                                   self.run.last_numbers, self.run_date)

    def deliveries(self, orders: DataFrame) -> DataFrame:
        return ops.transfer_deliveries(orders, self.run.t.cost_layers, self.run.last_numbers, self.run_date)


def transfer_endpoints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Resolved source and destination of each transfer form."""
    run = FormsRun(spark, tables_dir)
    return ops.transfer_endpoints(ops.transfer_headers(run.split, run.files), run.t.stock_locations)


def line_batches(spark: SparkSession, tables_dir: str, size: int = config.TRANSFER_LINES_PER_DOC) -> DataFrame:
    """Transfer lines cut into groups of 300 in sheet order."""
    lines = FormsRun(spark, tables_dir).lines("transfer").select("file_path", "sheet_row")
    return ops.line_batches(lines, size)


@sinks.stage_tables()
def transfer_orders(spark: SparkSession, tables_dir: str, run_date=config.TRANSFER_RUN_DATE) -> DataFrame:
    """Transfer document lines of accepted transfer forms."""
    out = TransferImport(FormsRun(spark, tables_dir, store=True), run_date).orders()
    return sinks.written(spark, out.drop("batch", "batch_pos"), "transfer-orders")


@sinks.stage_tables()
def transfer_deliveries(spark: SparkSession, tables_dir: str, run_date=config.TRANSFER_RUN_DATE) -> DataFrame:
    """Costed 'Transfer Request' delivery lines per new transfer."""
    imp = TransferImport(FormsRun(spark, tables_dir, store=True), run_date)
    return sinks.written(spark, imp.deliveries(imp.orders()).drop("origin_location_id"), "transfer-deliveries")


@sinks.stage_tables()
def transfer_order_import(spark: SparkSession, tables_dir: str, deliver: bool = True,
                          run_date: _dt.date = config.TRANSFER_RUN_DATE, upload_dir: str | None = None,
                          submitted_by: str | None = None, target: str | None = None, output_dir: str | None = None,
                          run_id: str | None = None) -> DataFrame:
    """Import transfer forms: reject bad files whole, cut accepted ones into
    documents of 300 lines, number and commit them (and, when ``deliver``,
    their costed transfer deliveries) as one run. Files already imported in
    ``target`` are skipped and their numbers are not given again. Workbooks in
    ``upload_dir`` were uploaded by the login ``submitted_by``, whose branch
    they must leave from. Returns one row per imported line."""
    root = sinks.output_root(spark, output_dir)
    target = target or f"{root}/transfers-{sinks.new_run_id()}"
    run_id = run_id or sinks.new_run_id()
    cells = cells_from_workbooks(spark, upload_dir, "transfer", root, run_id, tables_dir, submitted_by)
    done, taken = _used(sinks.earlier_rows(spark, target, "pt_line", run_id), "pt_number")
    delivered = sinks.earlier_rows(spark, target, "gdv_head", run_id)
    if delivered is not None:
        taken = taken.union(delivered.select("gdv_number"))
    imp = TransferImport(FormsRun(spark, tables_dir, cells, done, taken, store=True), run_date)
    orders = sinks.cut_lineage(spark, imp.orders(), f"transfer-orders-{run_id}", output_dir)
    tables = {"pt_line": orders,
              "pt_head": orders.select("pt_number", "trans_date", "due_date", "origin_branch_id", "dest_branch_id",
                                       "origin_location_id", "dest_location_id", "head_status").distinct()}
    if deliver:
        gdv = imp.deliveries(orders)
        tables["gdv_line"] = gdv
        tables["gdv_head"] = gdv.select("gdv_number", "ref_number", "delivery_type", "subject_id").distinct()
    tables["rejected_files"] = imp.rejects
    sinks.document_sink(spark, tables, target, run_id)
    pt = sinks.read_committed(spark, target, "pt_line", orders.schema).filter(F.col("run_id") == run_id)
    out = pt.select("file_path", "sheet_row", "pt_number", "product_id", "qty")
    if deliver:
        g = sinks.read_committed(spark, target, "gdv_line", tables["gdv_line"].schema) \
            .filter(F.col("run_id") == run_id) \
            .select("file_path", "sheet_row", "gdv_number", "unit_cost")
        out = out.join(g, ["file_path", "sheet_row"], "left")
    else:
        out = out.withColumn("gdv_number", F.lit(None).cast("string")).withColumn(
            "unit_cost", F.lit(None).cast("double"))
    return out.select("file_path", "sheet_row", "pt_number", "gdv_number", "product_id", "qty", "unit_cost")
