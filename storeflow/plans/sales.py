"""Sales posting jobs: from staged POS lines to the posted document chain.

``SalesRun`` builds the shared steps once per run (scope, pending lines,
master join, daily rows, totals, numbers), so every job below is the same
plan cut at a different point. The daily rows are the one intermediate
every document derives from; ``sales_posting`` materialises them once.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storeflow import config
from storeflow.operators import documents as docs
from storeflow.operators import inventory as inv
from storeflow.operators import sales as ops
from storeflow.operators import numbering as num
from storeflow.sources import sinks
from storeflow.sources.tables import Tables

DAILY_COLUMNS = ops.DAILY_KEYS + ["price", "qty", "tot_price", "amt_point", "amt_voucher"]


class SalesRun:
    """The shared steps of one posting run over a folder of tables."""

    def __init__(self, spark: SparkSession, tables_dir: str, brand: str = config.DEFAULT_BRAND,
                 skip: Sequence[str] = (), start_date=config.DEFAULT_START_DATE,
                 end_date=config.DEFAULT_END_DATE, staged: DataFrame | None = None,
                 erp_docs: DataFrame | None = None, extra_numbers: DataFrame | None = None,
                 materialize: bool = False, extra_line_ids: DataFrame | None = None):
        self.spark = spark
        self.t = Tables(spark, tables_dir)
        self.brand, self.skip = brand, tuple(skip)
        self.start_date, self.end_date = start_date, end_date
        self._staged, self._erp = staged, erp_docs
        self._extra_numbers = extra_numbers
        self._extra_line_ids = extra_line_ids
        self.materialize = materialize

    @property
    def staged(self) -> DataFrame:
        return self._staged if self._staged is not None else self.t.staged_lines

    @property
    def erp_docs(self) -> DataFrame:
        return self._erp if self._erp is not None else self.t.erp_docs

    @property
    def window_staged(self) -> DataFrame:
        """Staged rows whose order date lies in the posting window (posted or
        not), read with the window pushed into the scan: the only rows a run
        can flag, and the copies its data-quality check looks at."""
        return ops.ordered_within(self.staged, self.start_date, self.end_date)

    @cached_property
    def scope(self) -> DataFrame:
        return ops.store_scope(self.t.stock_locations, self.brand, self.skip)

    @cached_property
    def pending(self) -> DataFrame:
        return ops.pending_sales_lines(self.staged, self.scope, self.start_date, self.end_date)

    @cached_property
    def joined(self) -> DataFrame:
        pending = self.pending.select(
            "id", "order_id", "sales_date", "outlet_name", "sku", "quantity", "subtotal_detail",
            "tax_amount", "amount_point", "amount_voucher", F.col("product_id").alias("product_id_pos"))
        return ops.sales_master_join(pending, self.t.product_master, self.t.stock_locations,
                                     self.t.customer_sites)

    @cached_property
    def daily(self) -> DataFrame:
        return ops.daily_product_sales(self.joined)

    @cached_property
    def fixed_daily(self) -> DataFrame:
        """The daily rows every total and document derives from. With
        ``materialize`` they are written once to the shared folder and read
        back, so several outputs reuse them instead of recomputing."""
        if not self.materialize:
            return self.daily
        return sinks.cut_lineage(self.spark, self.daily, "daily-product-sales")

    @cached_property
    def totals(self) -> DataFrame:
        return ops.store_day_totals(self.fixed_daily)

    @cached_property
    def invoice_totals(self) -> DataFrame:
        return ops.invoice_totals(self.fixed_daily, self.totals)

    @cached_property
    def current_line_id(self):
        """Highest document line id in use (a scalar subquery)."""
        ids = self.erp_docs.select(F.col("doc_line_id").alias("line_id"))
        if self._extra_line_ids is not None:
            ids = ids.unionByName(self._extra_line_ids.select("line_id"))
        return ids.agg(F.max("line_id")).scalar()

    @cached_property
    def last_numbers(self) -> DataFrame:
        numbers = self.erp_docs.select("trans_num")
        if self._extra_numbers is not None:
            numbers = numbers.unionByName(self._extra_numbers.select("trans_num"))
        return num.last_document_number(numbers)

    @cached_property
    def sales_orders(self) -> tuple[DataFrame, DataFrame]:
        names = ops.branch_names(self.t.stock_locations)
        return docs.sales_orders(self.fixed_daily, self.totals, names, self.last_numbers)

    @cached_property
    def delivery_orders(self) -> tuple[DataFrame, DataFrame]:
        return docs.delivery_orders(*self.sales_orders, self.last_numbers)

    @cached_property
    def goods_deliveries(self) -> tuple[DataFrame, DataFrame]:
        return docs.goods_deliveries(*self.delivery_orders, self.t.cost_layers, self.last_numbers)

    @cached_property
    def invoices(self) -> tuple[DataFrame, DataFrame]:
        return docs.sales_invoices(*self.goods_deliveries, self.sales_orders[0], self.invoice_totals)


def store_scope(spark: SparkSession, tables_dir: str, brand: str = config.DEFAULT_BRAND,
                skip: Sequence[str] = ()) -> DataFrame:
    """Branches a posting run covers, ranked by name."""
    return SalesRun(spark, tables_dir, brand, skip).scope.select(
        "branch_id", "branch_name", F.col("name_rank").cast("int"))


def pending_sales_lines(spark: SparkSession, tables_dir: str, **kw) -> DataFrame:
    """Staged lines still to post."""
    return SalesRun(spark, tables_dir, **kw).pending.select(
        "id", "order_id", "sales_date", "outlet_name", "sku", "quantity")


def sales_master_join(spark: SparkSession, tables_dir: str, output_dir: str | None = None, **kw) -> DataFrame:
    """Pending lines resolved to ERP product, branch, shop, customer and site.
    Lines that match no master are written as a report with the first missing one."""
    run = SalesRun(spark, tables_dir, **kw)
    rejects = ops.sales_master_rejects(run.pending, run.t.product_master, run.t.stock_locations, run.t.customer_sites)
    sinks.write_table(rejects, f"{sinks.output_root(spark, output_dir)}/exceptions/sales_master_join-{sinks.new_run_id()}")
    return run.joined.select(
        "id", "sales_date", "branch_id", "location_id", "customer_id", "customer_location_id", "product_id")


def sales_master_rejects(spark: SparkSession, tables_dir: str, **kw) -> DataFrame:
    """Pending lines that match no master row, with the missing master."""
    run = SalesRun(spark, tables_dir, **kw)
    t = run.t
    return ops.sales_master_rejects(run.pending, t.product_master, t.stock_locations, t.customer_sites)


def daily_product_sales(spark: SparkSession, tables_dir: str, **kw) -> DataFrame:
    """Per day, store and product: net price, quantity, gross, points, vouchers."""
    return SalesRun(spark, tables_dir, **kw).daily.select(*DAILY_COLUMNS)


def store_day_totals(spark: SparkSession, tables_dir: str, **kw) -> DataFrame:
    """Per store-day grand total and discount."""
    return SalesRun(spark, tables_dir, **kw).totals.select(
        "sales_date", "branch_id", "grand_total", "discount", "line_count")


def invoice_totals(spark: SparkSession, tables_dir: str, **kw) -> DataFrame:
    """Per store-day VAT-inclusive invoice total after the discount."""
    return SalesRun(spark, tables_dir, **kw).invoice_totals


def mark_synced(spark: SparkSession, tables_dir: str, scope: str = "store_day",
                output_dir: str | None = None, write_ledger: bool = True, **kw) -> DataFrame:
    """Flag staged lines posted by the run's daily rows; newly flagged ids
    that the posted-line ledger doesn't hold yet are appended to it."""
    run = SalesRun(spark, tables_dir, **kw)
    flags = ops.mark_synced(run.staged, run.daily, scope)
    if write_ledger:
        path = f"{sinks.output_root(spark, output_dir)}/posted_lines"
        new = flags.filter("newly_synced").select(
            "id", F.lit(scope).alias("scope"), F.current_timestamp().alias("synced_at"))
        if sinks.path_exists(spark, path):
            new = new.join(spark.read.schema(new.schema).parquet(path), "id", "left_anti")
        sinks.write_table(new, path, mode="append")
    return flags.select("id", "is_sync")


def staged_duplicate_orders(spark: SparkSession, tables_dir: str, output_dir: str | None = None,
                            write_report: bool = True) -> DataFrame:
    """Orders staged more than once; written as a data-quality report."""
    out = ops.staged_duplicate_orders(Tables(spark, tables_dir).staged_lines)
    if write_report:
        path = f"{sinks.output_root(spark, output_dir)}/reports/staged_duplicate_orders-{sinks.new_run_id()}"
        sinks.write_table(out, path)
        return spark.read.schema(out.schema).parquet(path)
    return out


def master_key_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Master keys that would multiply sales rows when posting."""
    t = Tables(spark, tables_dir)
    return ops.master_key_check(t.product_master, t.stock_locations, t.customer_sites)


def stock_shortages(spark: SparkSession, tables_dir: str, output_dir: str | None = None,
                    write_report: bool = True, **kw) -> DataFrame:
    """Daily rows short of whole-unit stock at the shop; written as an
    exception table (the lines are still posted)."""
    run = SalesRun(spark, tables_dir, **kw)
    out = inv.stock_shortages(run.daily, inv.stock_on_hand(_ledger_of(run.t.stock_card, run.daily)))
    if write_report:
        path = f"{sinks.output_root(spark, output_dir)}/exceptions/stock_shortages-{sinks.new_run_id()}"
        sinks.write_table(out, path)
        return spark.read.schema(out.schema).parquet(path)
    return out


@sinks.stage_tables()
def fifo_unit_cost(spark: SparkSession, tables_dir: str, variant: str = "sales", **kw) -> DataFrame:
    """FIFO unit cost of each daily product row at its shop location."""
    run = SalesRun(spark, tables_dir, **kw)
    costed = inv.fifo_unit_cost(run.daily, run.t.cost_layers, variant)
    return sinks.written(spark, costed.select("sales_date", "branch_id", "location_id", "customer_location_id",
                                              "pos_product_id", "product_id", "qty", "unit_cost"), "unit-costs")


def last_document_number(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Highest existing number per scheme and period."""
    return num.last_document_number(Tables(spark, tables_dir).erp_docs)


def document_numbers(spark: SparkSession, tables_dir: str, **kw) -> DataFrame:
    """Sales order, delivery order and goods delivery numbers per store-day."""
    run = SalesRun(spark, tables_dir, **kw)
    names = ops.branch_names(run.t.stock_locations)
    days = run.totals.select("sales_date", "branch_id").join(names, "branch_id", "left")
    order = [F.col("sales_date"), F.col("branch_name"), F.col("branch_id")]
    d = num.assign_numbers(days, run.last_numbers, "so", "sales_date", order[1:], "so_number")
    d = num.assign_numbers(d, run.last_numbers, "do", "sales_date", order, "do_number")
    d = num.assign_numbers(d, run.last_numbers, "gd", "sales_date", order, "gd_number")
    return d.select("sales_date", "branch_id", "so_number", "do_number", "gd_number")


def surrogate_ids(spark: SparkSession, tables_dir: str, **kw) -> DataFrame:
    """Line ids above the ERP's current maximum for the run's daily rows."""
    run = SalesRun(spark, tables_dir, **kw)
    out = num.surrogate_ids(run.daily, run.current_line_id, ["sales_date", "branch_id"],
                            ["location_id", "customer_id", "customer_location_id", "outlet_name",
                             "product_id", "pos_product_id", "sku"])
    return out.select(*ops.DAILY_KEYS, "line_id")


def _written_lines(spark: SparkSession, kind: str, heads: DataFrame, lines: DataFrame, output_dir: str | None,
                   **links: DataFrame) -> DataFrame:
    """Commit the head, line and link tables of one kind of document in a
    folder of their own and return the written lines."""
    run_id = sinks.new_run_id()
    target = f"{sinks.output_root(spark, output_dir)}/documents/{kind}-{run_id}"
    sinks.document_sink(spark, {f"{kind}_head": heads, f"{kind}_line": lines, **links}, target, run_id)
    return sinks.read_committed(spark, target, f"{kind}_line", lines.schema)


@sinks.stage_tables()
def sales_orders(spark: SparkSession, tables_dir: str, output_dir: str | None = None, materialize: bool = True,
                 **kw) -> DataFrame:
    """Numbered sales order lines, one per daily product row; heads and lines are written."""
    heads, lines = SalesRun(spark, tables_dir, materialize=materialize, **kw).sales_orders
    return _written_lines(spark, "so", heads, lines, output_dir).select("so_number", "sales_date", "branch_id", "location_id", "customer_id",
                        "customer_location_id", "pos_product_id", "product_id", "qty", "price",
                        "line_total", "vat", "head_total", "head_status", "line_status")


@sinks.stage_tables()
def delivery_orders(spark: SparkSession, tables_dir: str, output_dir: str | None = None, materialize: bool = True,
                    **kw) -> DataFrame:
    """Numbered delivery order lines pointing at the sales order lines; heads,
    lines and the links to sales orders are written."""
    heads, lines = SalesRun(spark, tables_dir, materialize=materialize, **kw).delivery_orders
    links = heads.select("do_number", "so_number")
    return _written_lines(spark, "do", heads, lines, output_dir, do_so_link=links).select("do_number", "so_number", "sales_date", "due_date", "branch_id", "location_id",
                        "customer_location_id", "pos_product_id", "product_id", "qty", "head_status")


@sinks.stage_tables()
def customer_expenses(spark: SparkSession, tables_dir: str, output_dir: str | None = None, **kw) -> DataFrame:
    """Customer expenses for sales orders with a positive discount."""
    heads, _ = SalesRun(spark, tables_dir, materialize=True, **kw).sales_orders
    return sinks.written(spark, docs.customer_expenses(heads), "customer-expenses", output_dir)


@sinks.stage_tables()
def goods_deliveries(spark: SparkSession, tables_dir: str, output_dir: str | None = None, **kw) -> DataFrame:
    """Numbered 'Sales Delivery' lines costed FIFO; heads and lines are written."""
    heads, lines = SalesRun(spark, tables_dir, materialize=True, **kw).goods_deliveries
    return _written_lines(spark, "gd", heads, lines, output_dir).select("gd_number", "ref_number", "delivery_type", "sales_date", "branch_id", "location_id",
                        "customer_location_id", "pos_product_id", "product_id", "qty", "received_qty",
                        "unit_cost", "head_status", "line_status")


@sinks.stage_tables()
def sales_invoices(spark: SparkSession, tables_dir: str, output_dir: str | None = None, materialize: bool = True,
                   **kw) -> DataFrame:
    """Invoice lines per goods delivery with the discount and total; heads,
    lines and the links to goods deliveries are written."""
    heads, lines = SalesRun(spark, tables_dir, materialize=materialize, **kw).invoices
    links = heads.select("inv_number", "gd_number")
    return _written_lines(spark, "inv", heads, lines, output_dir, inv_gd_link=links).select("inv_number", "sales_date", "due_date", "branch_id", "discount", "invoice_total",
                        "head_status", "customer_location_id", "pos_product_id", "product_id", "location_id",
                        "qty", "price", "vat")


def status_transitions(spark: SparkSession, tables_dir: str, posted: Sequence[str] | None = None) -> DataFrame:
    """Guarded status updates closing posted sales chains."""
    erp = Tables(spark, tables_dir).erp_docs
    posted_df = None
    if posted is not None:
        posted_df = spark.createDataFrame([(p,) for p in posted], "so_number string")
    return docs.status_transitions(erp, posted_df)


def sales_chain_reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quantity agreement along each posted sales chain."""
    return docs.sales_chain_reconcile(Tables(spark, tables_dir).erp_docs)


def post_documents(spark: SparkSession, run: SalesRun, target: str, run_id: str,
                   output_dir: str | None = None) -> dict[str, DataFrame]:
    """Build every document table of ``run`` and commit them as run
    ``run_id`` under ``target``. The daily rows are materialised once in the
    shared folder and every document derives from them."""
    daily = run.fixed_daily

    def fixed(df: DataFrame, name: str) -> DataFrame:
        return sinks.cut_lineage(spark, df, f"{name}-{run_id}", output_dir)

    # Heads are numbered once and the FIFO-costed lines computed once; every
    # later table (lines, links, invoices) reads those written tables.
    so_h, so_l = run.sales_orders
    so_h = fixed(so_h, "so-head")
    # Sales order lines get ids above the highest line id already used; the
    # delivery, goods delivery and invoice line made from each of them get
    # the same id shifted by 1, 2 and 3 times the number of lines, so every
    # document's lines are consecutive and each points at its parent line.
    so_l = fixed(num.surrogate_ids(so_l, run.current_line_id, ["sales_date", "branch_id"],
                                   ["so_number", *docs.LINE_KEYS, "outlet_name", "sku"], "so_line_id"), "so-line")
    n = so_l.agg(F.count(F.lit(1))).scalar()
    do_h, do_l = docs.delivery_orders(so_h, so_l, run.last_numbers)
    do_h = fixed(do_h, "do-head")
    do_l = do_l.withColumn("do_line_id", F.col("so_line_id") + n)
    gd_h, gd_l = docs.goods_deliveries(do_h, do_l, run.t.cost_layers, run.last_numbers)
    gd_l = gd_l.withColumn("do_line_id", F.col("so_line_id") + n) \
        .withColumn("gd_line_id", F.col("so_line_id") + 2 * n)
    gd_h, gd_l = fixed(gd_h, "gd-head"), fixed(gd_l, "gd-line")
    inv_h, inv_l = docs.sales_invoices(gd_h, gd_l, so_h, run.invoice_totals)
    inv_l = inv_l.withColumn("gd_line_id", F.col("so_line_id") + 2 * n) \
        .withColumn("inv_line_id", F.col("so_line_id") + 3 * n)
    t = run.t
    tables = {
        "so_head": so_h, "so_line": so_l,
        "do_head": do_h, "do_line": do_l,
        "do_so_link": do_h.select("do_number", "so_number"),
        "customer_expense": docs.customer_expenses(so_h),
        "gd_head": gd_h, "gd_line": gd_l,
        "inv_head": inv_h, "inv_line": inv_l,
        "inv_gd_link": inv_h.select("inv_number", "gd_number"),
        "stock_shortage": inv.stock_shortages(daily, inv.stock_on_hand(_ledger_of(t.stock_card, daily))),
        "master_rejects": ops.sales_master_rejects(run.pending, t.product_master, t.stock_locations,
                                                   t.customer_sites),
        # Only lines that reached the documents; those without a master stay pending.
        "posted_lines": run.joined.select("id").distinct(),
        "status_updates": _closing_statuses(so_h, do_l, gd_l),
        # Data-quality findings written with the run: master keys that
        # multiply sales rows, and orders staged more than once.
        "master_key_issues": ops.master_key_check(t.product_master, t.stock_locations, t.customer_sites),
        "duplicate_orders": ops.staged_duplicate_orders(run.window_staged),
    }
    sinks.document_sink(spark, tables, target, run_id)
    return tables


def _ledger_of(stock_card: DataFrame, daily: DataFrame) -> DataFrame:
    """Ledger rows of the products and shop locations the run sold: on-hand
    is only needed there, so the rest of the ledger is not aggregated."""
    keys = daily.select("product_id", "location_id").distinct()
    return stock_card.join(keys, ["product_id", "location_id"], "left_semi")


def _closing_statuses(so_heads: DataFrame, do_lines: DataFrame, gd_lines: DataFrame) -> DataFrame:
    """The guarded status updates that close this run's delivery orders and
    goods deliveries once their sales orders are posted."""
    as_docs = (do_lines.select(F.col("do_line_id").alias("doc_line_id"), F.lit("DO").alias("doc_type"),
                               F.col("do_number").alias("trans_num"), F.col("so_number").alias("ref_num"),
                               F.lit(None).cast("string").alias("delivery_type"), "head_status",
                               F.lit(config.DO_LINE_STATUS).alias("line_status"))
               .unionByName(gd_lines.select(F.col("gd_line_id").alias("doc_line_id"), F.lit("GDV").alias("doc_type"),
                                            F.col("gd_number").alias("trans_num"), F.col("ref_number").alias("ref_num"),
                                            "delivery_type", "head_status", "line_status")))
    return docs.status_transitions(as_docs, so_heads.select("so_number"))


def posting_summary(spark: SparkSession, target: str, tables: dict[str, DataFrame],
                    run_id: str | None = None) -> DataFrame:
    """One row per posted store-day of committed runs (or of one run)."""
    def read(name):
        df = sinks.read_committed(spark, target, name, tables[name].schema)
        return df.filter(F.col("run_id") == run_id) if run_id else df
    heads, dos, gds, invs = read("so_head"), read("do_head"), read("gd_head"), read("inv_head")
    return (heads.select("run_id", "so_number", "sales_date", "branch_id", "head_total", "discount")
            .join(dos.select("run_id", "so_number", "do_number"), ["run_id", "so_number"], "left")
            .join(gds.select("run_id", "so_number", "gd_number"), ["run_id", "so_number"], "left")
            .join(invs.select("run_id", "gd_number", "invoice_total"), ["run_id", "gd_number"], "left")
            .select("run_id", "sales_date", "branch_id", "so_number", "do_number", "gd_number",
                    "head_total", "discount", "invoice_total"))


@sinks.stage_tables()
def sales_posting(spark: SparkSession, tables_dir: str, output_dir: str | None = None,
                  run_id: str | None = None, target: str | None = None, start_date=None, end_date=None,
                  **kw) -> DataFrame:
    """Post every store-day's pending sales as one committed document run.
    Dates, if given, limit it to orders from ``start_date`` to ``end_date``.

    Writes sales order, delivery order, expense, goods delivery and invoice
    heads and lines (line ids pointing at parent lines), their link tables,
    the closing status updates, the shortage exceptions, the master rejects,
    the data-quality findings and the posted-line ledger under one run id
    with a commit marker,
    and returns one summary row per posted store-day read back from the
    committed tables. Posting again into the same ``target`` skips lines an
    earlier committed run posted and continues its numbers and line ids, so
    a rerun over unchanged staging posts nothing.
    """
    root = sinks.output_root(spark, output_dir)
    target = target or f"{root}/documents-{sinks.new_run_id()}"
    run_id = run_id or sinks.new_run_id()
    kw |= {"start_date": start_date, "end_date": end_date}
    run = SalesRun(spark, tables_dir, materialize=True, **kw)
    if sinks.path_exists(spark, f"{target}/_runs"):
        # Earlier committed runs into this target: their posted lines are not
        # pending any more, and their numbers and line ids are taken.
        earlier = committed_posting(spark, target, exclude_run=run_id)
        staged = run.staged.join(earlier["posted_lines"], "id", "left_anti")
        kw |= {"staged": staged, "extra_numbers": earlier["numbers"], "extra_line_ids": earlier["line_ids"]}
        run = SalesRun(spark, tables_dir, materialize=True, **kw)
    tables = post_documents(spark, run, target, run_id, output_dir)
    return posting_summary(spark, target, tables, run_id)


# Numbered heads and line-id columns of a committed posting run.
_NUMBERED = {"so_head": "so_number", "do_head": "do_number", "gd_head": "gd_number"}
_LINE_IDS = {"so_line": "so_line_id", "do_line": "do_line_id", "gd_line": "gd_line_id", "inv_line": "inv_line_id"}


def committed_posting(spark: SparkSession, target: str, exclude_run: str | None = None) -> dict[str, DataFrame]:
    """What committed posting runs in ``target`` have used: posted staged
    line ids, document numbers and line ids."""
    def read(name, column, dtype):
        df = sinks.read_committed(spark, target, name, T.StructType([T.StructField(column, dtype)]))
        return (df.filter(F.col("run_id") != exclude_run) if exclude_run else df).select(column)

    def union(parts):
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    return {
        "posted_lines": read("posted_lines", "id", T.LongType()).distinct(),
        "numbers": union([read(n, c, T.StringType()).select(F.col(c).alias("trans_num"))
                          for n, c in _NUMBERED.items()]),
        "line_ids": union([read(n, c, T.LongType()).select(F.col(c).alias("line_id"))
                           for n, c in _LINE_IDS.items()]),
    }
