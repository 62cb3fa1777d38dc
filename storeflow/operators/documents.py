"""Sales document chain: sales order, delivery order, customer expense, goods
delivery and invoice, built from the daily product rows of all store-days.

Each builder returns ``(heads, lines)`` DataFrames; lines carry the head's
number so that the ERP tables can be written straight from them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeflow import config
from storeflow.operators.inventory import fifo_unit_cost
from storeflow.operators.numbering import assign_numbers

LINE_KEYS = ["customer_location_id", "pos_product_id", "product_id", "location_id"]


def _carried(df: DataFrame) -> list[str]:
    """Columns that travel from a document's lines to its children."""
    return [c for c in ("so_line_id", "outlet_name") if c in df.columns]


def sales_orders(daily: DataFrame, totals: DataFrame, names: DataFrame,
                 last_numbers: DataFrame) -> tuple[DataFrame, DataFrame]:
    """One sales order per store-day and one line per daily product row.

    Heads of one date are numbered in binary order of branch name, ties by
    branch id. The head carries the store-day's grand total and the least
    customer, customer site and shop location of its rows. Line total is the
    rounded price times quantity; VAT 0.
    """
    heads = totals.join(names, "branch_id", "left")
    heads = assign_numbers(heads, last_numbers, "so", "sales_date",
                           [F.col("branch_name"), F.col("branch_id")], "so_number")
    heads = heads.select(
        "so_number", "sales_date", "branch_id", "branch_name",
        F.col("head_location_id").alias("location_id"),
        F.col("head_customer_id").alias("customer_id"),
        F.col("head_customer_location_id").alias("customer_location_id"),
        F.col("grand_total").alias("head_total"), "discount",
        F.lit(config.SO_HEAD_STATUS).alias("head_status"))
    lines = daily.join(heads.select("sales_date", "branch_id", "so_number", "head_total", "head_status"),
                       ["sales_date", "branch_id"])
    lines = lines.select(
        "so_number", "sales_date", "branch_id", "location_id", "customer_id", "customer_location_id",
        "pos_product_id", "product_id", "qty", "price",
        (F.col("price") * F.col("qty")).cast("decimal(18,6)").alias("line_total"),
        F.lit(0).cast("decimal(5,2)").alias("vat"),
        "head_total", "head_status", F.lit(config.SO_LINE_STATUS).alias("line_status"),
        "outlet_name", "sku", "tot_price", "amt_point", "amt_voucher")
    return heads, lines


def delivery_orders(so_heads: DataFrame, so_lines: DataFrame,
                    last_numbers: DataFrame) -> tuple[DataFrame, DataFrame]:
    """One delivery order per sales order, numbered per month of the sales
    date in sales-order number order, due the same day; its lines point at
    the sales order lines (``so_number`` plus the line keys)."""
    heads = assign_numbers(so_heads, last_numbers, "do", "sales_date", ["so_number"], "do_number")
    heads = heads.select(
        "do_number", "so_number", "sales_date", F.col("sales_date").alias("due_date"), "branch_id",
        "location_id", "customer_id", "customer_location_id", "head_total",
        F.lit(config.DO_HEAD_STATUS).alias("head_status"))
    lines = so_lines.select("so_number", *LINE_KEYS, "qty", "price", *_carried(so_lines)).join(
        heads.select("so_number", "do_number", "sales_date", "due_date", "branch_id",
                     F.col("customer_id").alias("head_customer_id"), "head_status"), "so_number")
    lines = lines.select("do_number", "so_number", "sales_date", "due_date", "branch_id", "location_id",
                         "customer_location_id", "pos_product_id", "product_id", "qty", "price",
                         "head_customer_id", "head_status", *_carried(so_lines))
    return heads, lines


def customer_expenses(so_heads: DataFrame) -> DataFrame:
    """One expense per sales order whose point and voucher discount is above 0."""
    return so_heads.filter(F.col("discount") > 0).select(
        "so_number", "sales_date", "customer_id",
        F.col("discount").cast("decimal(18,2)").alias("amount"),
        F.lit(config.EXPENSE_STATUS).alias("status"))


def goods_deliveries(do_heads: DataFrame, do_lines: DataFrame, layers: DataFrame,
                     last_numbers: DataFrame) -> tuple[DataFrame, DataFrame]:
    """A 'Sales Delivery' goods delivery per delivery order, numbered per month
    in delivery-order number order; lines costed FIFO (sales variant) at
    their product and shop location, received quantity equal to shipped."""
    heads = assign_numbers(do_heads, last_numbers, "gd", "sales_date", ["do_number"], "gd_number")
    heads = heads.select(
        "gd_number", F.col("do_number").alias("ref_number"), "so_number",
        F.lit("Sales Delivery").alias("delivery_type"), "sales_date", "branch_id", "location_id",
        "customer_id", F.lit(config.GD_HEAD_STATUS).alias("head_status"))
    costed = fifo_unit_cost(do_lines.drop("head_status", "head_customer_id"), layers, "sales")
    lines = costed.join(heads.select("gd_number", F.col("ref_number").alias("do_number"), "delivery_type",
                                     "head_status"), "do_number")
    lines = lines.select(
        "gd_number", F.col("do_number").alias("ref_number"), "delivery_type", "sales_date", "branch_id",
        "location_id", "customer_location_id", "pos_product_id", "product_id", "qty",
        F.col("qty").alias("received_qty"), "unit_cost", "head_status",
        F.lit(config.GD_LINE_STATUS).alias("line_status"), "so_number", "price", *_carried(do_lines))
    return heads, lines


def sales_invoices(gd_heads: DataFrame, gd_lines: DataFrame, so_heads: DataFrame,
                   inv_totals: DataFrame) -> tuple[DataFrame, DataFrame]:
    """An invoice per goods delivery, reusing its number: the store-day's
    discount and invoice total, lines at the sales order price and VAT 11."""
    heads = (gd_heads.join(so_heads.select("so_number", "discount"), "so_number")
             .join(inv_totals, ["sales_date", "branch_id"])
             .select(F.col("gd_number").alias("inv_number"), "gd_number", "sales_date",
                     F.col("sales_date").alias("due_date"), "branch_id",
                     F.col("discount").cast("decimal(18,2)").alias("discount"), "invoice_total",
                     F.lit(config.INV_HEAD_STATUS).alias("head_status")))
    lines = gd_lines.select("gd_number", *LINE_KEYS, "qty", "price", *_carried(gd_lines)).join(
        heads.select("gd_number", "inv_number", "sales_date", "due_date", "branch_id", "discount",
                     "invoice_total", "head_status"), "gd_number")
    lines = lines.select(
        "inv_number", "sales_date", "due_date", "branch_id", "discount", "invoice_total", "head_status",
        "customer_location_id", "pos_product_id", "product_id", "location_id", "qty",
        F.col("price").cast("decimal(18,2)").alias("price"),
        F.lit(config.VAT_PERCENT).cast("decimal(5,2)").alias("vat"), "gd_number", *_carried(gd_lines))
    return heads, lines


def status_transitions(erp_docs: DataFrame, posted: DataFrame | None = None) -> DataFrame:
    """Guarded status updates that close posted sales chains: a delivery
    order of a posted sales order goes 3 -> 5; its 'Sales Delivery' goods
    delivery head 3 -> 4 and lines 1 -> 4. ``posted`` holds ``so_number``
    values (default every sales order number). One row per DO or GDV line.
    """
    if posted is None:
        posted = erp_docs.filter(F.col("doc_type") == "SO").select(F.col("trans_num").alias("so_number"))
    posted_keys = posted.select(F.col("so_number").alias("_so")).distinct().withColumn("_p", F.lit(True))
    dos = (erp_docs.filter(F.col("doc_type") == "DO")
           .join(posted_keys, F.col("ref_num") == F.col("_so"), "left_semi")
           .select(F.col("trans_num").alias("_do")).distinct().withColumn("_d", F.lit(True)))
    docs = erp_docs.filter(F.col("doc_type").isin("DO", "GDV")) \
        .select("doc_line_id", "doc_type", "trans_num", "ref_num", "delivery_type", "head_status", "line_status")
    j = (docs.join(posted_keys, (F.col("doc_type") == "DO") & (F.col("ref_num") == F.col("_so")), "left")
         .join(dos, (F.col("doc_type") == "GDV") & (F.col("delivery_type") == "Sales Delivery")
               & (F.col("ref_num") == F.col("_do")), "left"))
    is_do = F.coalesce("_p", F.lit(False))
    is_gd = F.coalesce("_d", F.lit(False))
    head = (F.when(is_do & (F.col("head_status") == 3), F.lit(5))
            .when(is_gd & (F.col("head_status") == 3), F.lit(4))
            .otherwise(F.col("head_status")))
    line = F.when(is_gd & (F.col("line_status") == 1), F.lit(4)).otherwise(F.col("line_status"))
    return j.select("doc_line_id", "doc_type", "trans_num", head.alias("head_status"),
                    line.alias("line_status"))


def sales_chain_reconcile(erp_docs: DataFrame) -> DataFrame:
    """Quantities per sales order and product along SO -> DO -> 'Sales
    Delivery' GDV -> INV; ``consistent`` when all four agree."""
    so = erp_docs.filter(F.col("doc_type") == "SO")
    so_nums = so.select(F.col("trans_num").alias("so_number")).distinct()
    do = erp_docs.filter(F.col("doc_type") == "DO")
    do_map = (do.select(F.col("trans_num").alias("_do"), F.col("ref_num").alias("so_number")).distinct()
              .join(so_nums, "so_number"))
    gd = erp_docs.filter((F.col("doc_type") == "GDV") & (F.col("delivery_type") == "Sales Delivery"))
    gd_map = (gd.select(F.col("trans_num").alias("_gd"), F.col("ref_num").alias("_do")).distinct()
              .join(do_map, "_do").select("_gd", "so_number").distinct())
    inv = erp_docs.filter(F.col("doc_type") == "INV")

    def part(lines, key_col, mapping, map_key, kind):
        return (lines.select(F.col(key_col).alias(map_key), "product_id", "qty")
                .join(mapping, map_key).select("so_number", "product_id", "qty", F.lit(kind).alias("_k")))

    parts = (so.select(F.col("trans_num").alias("so_number"), "product_id", "qty", F.lit("SO").alias("_k"))
             .unionByName(part(do, "trans_num", do_map, "_do", "DO"))
             .unionByName(part(gd.filter(F.col("ref_num").isNotNull()), "trans_num", gd_map, "_gd", "GD"))
             .unionByName(part(inv, "trans_num", gd_map, "_gd", "INV")))

    def qty_of(kind):
        return F.coalesce(F.sum(F.when(F.col("_k") == kind, F.col("qty"))), F.lit(0)) \
            .cast("decimal(28,6)").alias(f"{kind.lower()}_qty")

    g = parts.groupBy("so_number", "product_id").agg(qty_of("SO"), qty_of("DO"), qty_of("GD"), qty_of("INV"))
    return g.withColumn("consistent", (F.col("so_qty") == F.col("do_qty")) & (F.col("do_qty") == F.col("gd_qty"))
                        & (F.col("gd_qty") == F.col("inv_qty")))


def gross_profit(erp_docs: DataFrame, display: DataFrame) -> DataFrame:
    """Monthly revenue, cost of goods and gross profit per branch and product group.

    Invoice lines bring revenue net of VAT; cost comes from the 'Sales Delivery'
    lines under a number that an invoice shares. Lines are summed per product
    before they meet the masters.
    """
    invoice = F.col("doc_type") == "INV"
    invoiced = erp_docs.filter(invoice).select("trans_num").distinct()
    delivered = erp_docs.filter("doc_type = 'GDV' AND delivery_type = 'Sales Delivery'").join(invoiced, "trans_num", "left_semi")
    month = F.trunc(F.col("trans_date").cast("date"), "month")
    lines = erp_docs.filter(invoice).unionByName(delivered)
    value = F.coalesce(F.col("qty") * F.col("price"), F.lit(0))
    sums = lines.groupBy(month.alias("month"), "branch_id", "product_id").agg(
        F.sum(F.when(invoice, F.col("qty"))).alias("qty"), F.sum(F.when(invoice, value)).alias("revenue"),
        F.sum(F.when(~invoice, value)).alias("cost"))
    total = lambda c: F.round(F.coalesce(F.sum(c), F.lit(0)), 6)
    groups = sums.join(display.select("product_id", "category2_name"), "product_id", "left") \
        .groupBy("month", "branch_id", "category2_name").agg(
            total("qty").cast("decimal(28,6)").alias("qty"),
            *[total(c).cast("decimal(38,6)").alias(c) for c in ("revenue", "cost")])
    profit = (F.col("revenue") - F.col("cost")).cast("decimal(38,6)")
    return groups.withColumn("profit", profit).withColumn("margin", F.when(
        F.col("revenue") != 0, F.col("profit").cast("double") / F.col("revenue").cast("double")))
