"""Purchase-order and transfer imports from uploaded forms.

Forms arrive as ``sheet_split`` rows (one header row and line rows per
file). Validation produces per-file reject reasons; a rejected file is
removed with an anti join, so one bad file never affects another.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storeflow import config
from storeflow.functions.text import name_key, sheet_date, sheet_number
from storeflow.operators.inventory import fifo_unit_cost
from storeflow.operators.numbering import assign_numbers
from storeflow.sources.workbooks import field


def po_headers(split: DataFrame) -> DataFrame:
    """Purchase-order header: date, vendor, branch, VAT %, currency (B1-B5)."""
    h = split.filter((F.col("folder") == "purchase_order") & (F.col("section") == "header"))
    return h.select("file_path", field(1).alias("date_text"), field(2).alias("vendor"),
                    field(3).alias("branch"), field(4).alias("vat_text"), field(5).alias("currency"),
                    sheet_date(field(1)).alias("po_date"))


def form_line_rows(split: DataFrame, folder: str) -> DataFrame:
    return split.filter((F.col("folder") == folder) & (F.col("section") == "line")) \
        .select("file_path", "folder", "sheet_row", "fields")


def unknown_skus(split: DataFrame, products: DataFrame) -> DataFrame:
    """Purchase-order and transfer lines whose SKU, as exact text, is not a
    SKU of the product master; any such line rejects its file."""
    lines = split.filter(F.col("folder").isin("purchase_order", "transfer") & (F.col("section") == "line")) \
        .select("file_path", "folder", "sheet_row", field(1).alias("sku")).filter(F.col("sku").isNotNull())
    known = products.select(F.col("sku").alias("_known")).filter(F.col("_known").isNotNull()).distinct()
    return lines.join(known, lines["sku"] == known["_known"], "left_anti")


def duplicate_skus(split: DataFrame) -> DataFrame:
    """Every purchase-order line whose SKU (exact text; blanks count as one
    value) occurs on at least two lines of its file."""
    lines = form_line_rows(split, "purchase_order").select("file_path", "sheet_row", field(1).alias("sku"))
    w = Window.partitionBy("file_path", "sku")
    return lines.withColumn("_n", F.count(F.lit(1)).over(w)).filter(F.col("_n") > 1).drop("_n")


def fx_rate_asof(docs: DataFrame, rates: DataFrame, date_col: str = "po_date",
                 currency_col: str = "currency", base: str = config.BASE_CURRENCY) -> DataFrame:
    """Rate in force on each document date: the latest ``rate_date`` on or
    before it (the highest non-NULL rate if that date has several rows).
    The base currency gives 1; no rate, a NULL rate or a NULL date give 0
    with ``rate_missing`` true.

    Only the different dates of each currency are sorted together with its
    rate dates; the documents then join the rate of their date.
    """
    rate_t = "decimal(18,6)"
    day = rates.groupBy(F.col("currency").alias("_key"), F.col("rate_date").alias("_d")) \
        .agg(F.struct(F.max("rate").cast(rate_t).alias("rate")).alias("_r"))
    d = docs.withColumn("_key", F.col(currency_col)).withColumn("_d", F.col(date_col))
    asked = d.filter((F.col("_key") != base) & F.col("_d").isNotNull()).select("_key", "_d").distinct()
    w = Window.partitionBy("_key").orderBy("_d").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    in_force = asked.join(day, ["_key", "_d"], "full").select(
        "_key", "_d", F.last("_r", ignorenulls=True).over(w)["rate"].alias("_rate"))
    found = d.join(in_force, ["_key", "_d"], "left") \
        .withColumn("_rate", F.when(F.col("_key") == base, F.lit(1).cast(rate_t)).otherwise(F.col("_rate")))
    return (found.withColumn("rate_missing", F.col("_rate").isNull())
            .withColumn("rate", F.coalesce("_rate", F.lit(0)).cast(rate_t))
            .drop("_rate", "_key", "_d"))


def _lookup(df: DataFrame, key: Column, id_col: str, alias: str) -> DataFrame:
    return (df.filter(key.isNotNull()).groupBy(key.alias("_k")).agg(F.min(id_col).alias(alias))
            .withColumnRenamed("_k", f"_k_{alias}"))


def po_resolve(split: DataFrame, locations: DataFrame, suppliers: DataFrame, products: DataFrame) -> DataFrame:
    """Branch, vendor and SKU names of each purchase-order line resolved to
    ids (names compare ignoring case and trailing blanks; lowest id wins)."""
    h = po_headers(split).select("file_path", "vendor", "branch")
    lines = form_line_rows(split, "purchase_order").select("file_path", "sheet_row", field(1).alias("sku"))
    br = _lookup(locations, name_key("branch_name"), "branch_id", "branch_id")
    sp = _lookup(suppliers, name_key("store_name"), "supplier_id", "supplier_id")
    pr = _lookup(products, name_key("sku"), "product_id", "product_id")
    j = (lines.join(h, "file_path", "left")
         .join(br, name_key("branch") == F.col("_k_branch_id"), "left")
         .join(sp, name_key("vendor") == F.col("_k_supplier_id"), "left")
         .join(pr, name_key("sku") == F.col("_k_product_id"), "left"))
    resolved = F.col("branch_id").isNotNull() & F.col("supplier_id").isNotNull() & F.col("product_id").isNotNull()
    return j.select("file_path", "sheet_row", "branch_id", "supplier_id", "product_id", resolved.alias("resolved"))


def po_line_pricing(split: DataFrame) -> DataFrame:
    """net = qty * price; line_total = net + net * vat / 100 with vat from B4
    (0 when empty). The sheet's own total column is ignored."""
    h = po_headers(split).select(
        "file_path", F.when(F.col("vat_text").isNull(), F.lit(0)).otherwise(sheet_number("vat_text", "decimal(5,2)"))
        .cast("decimal(5,2)").alias("vat"))
    lines = form_line_rows(split, "purchase_order").select(
        "file_path", "sheet_row", sheet_number(field(3)).alias("qty"), sheet_number(field(4)).alias("price"))
    j = lines.join(h, "file_path", "left")
    net = (F.col("qty") * F.col("price")).cast("decimal(18,6)")
    return j.select("file_path", "sheet_row", "qty", "price", "vat", net.alias("net"),
                    (net + net * F.col("vat") / F.lit(100)).cast("decimal(18,6)").alias("line_total"))


def po_totals(pricing: DataFrame) -> DataFrame:
    """Per file: total with VAT, net total, quantity and line count."""
    return pricing.groupBy("file_path").agg(
        F.sum("line_total").cast("decimal(28,6)").alias("total_with_vat"),
        F.sum("net").cast("decimal(28,6)").alias("net_total"),
        F.sum("qty").cast("decimal(28,6)").alias("total_qty"),
        F.count(F.lit(1)).alias("line_count"))


def po_rejects(split: DataFrame, products: DataFrame, locations: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Per-line reject reasons of purchase-order files, first failing check
    per file: unknown SKUs, then repeated SKUs, then unresolved names,
    non-numeric quantity or price, or an unparsable date."""
    unknown = unknown_skus(split, products).filter(F.col("folder") == "purchase_order") \
        .select("file_path", "sheet_row", F.lit("unknown_sku").alias("reason"), F.lit(1).alias("_rank"))
    dup = duplicate_skus(split).select("file_path", "sheet_row", F.lit("duplicate_sku").alias("reason"),
                                       F.lit(2).alias("_rank"))
    res = po_resolve(split, locations, suppliers, products).filter(~F.col("resolved")) \
        .select("file_path", "sheet_row", F.lit("unresolved").alias("reason"), F.lit(3).alias("_rank"))
    nums = po_line_pricing(split).filter(F.col("qty").isNull() | F.col("price").isNull()) \
        .select("file_path", "sheet_row", F.lit("not_a_number").alias("reason"), F.lit(3).alias("_rank"))
    dates = po_headers(split).filter(F.col("po_date").isNull()) \
        .select("file_path", F.lit(None).cast("int").alias("sheet_row"), F.lit("bad_date").alias("reason"),
                F.lit(3).alias("_rank"))
    allr = unknown.unionByName(dup).unionByName(res).unionByName(nums).unionByName(dates)
    first = allr.groupBy("file_path").agg(F.min("_rank").alias("_rank"))
    return allr.join(first, ["file_path", "_rank"]).drop("_rank")


def purchase_orders(accepted: DataFrame, split: DataFrame, rates: DataFrame, resolve: DataFrame,
                    totals: DataFrame, last_numbers: DataFrame) -> DataFrame:
    """One numbered head per accepted file: 'TRPO' + yyMM + counter per
    month, files numbered by date then path; the rate is stored, never
    applied to the total."""
    h = po_headers(split).join(accepted, "file_path", "left_semi")
    fx = fx_rate_asof(h.select("file_path", "po_date", "currency"), rates)
    ids = resolve.groupBy("file_path").agg(F.min("supplier_id").alias("supplier_id"),
                                           F.min("branch_id").alias("branch_id"))
    heads = fx.join(ids, "file_path").join(totals, "file_path")
    heads = assign_numbers(heads, last_numbers, "po", "po_date", ["po_date", "file_path"], "po_number")
    return heads.select("po_number", "file_path", "po_date", "supplier_id", "branch_id", "currency", "rate",
                        "rate_missing", F.col("total_with_vat").alias("grand_total"),
                        F.lit(config.PO_HEAD_STATUS).alias("status"))


# --- transfers --------------------------------------------------------------


def transfer_headers(split: DataFrame, files: DataFrame) -> DataFrame:
    """Transfer header: date, both branches and warehouses, and the uploader."""
    h = split.filter((F.col("folder") == "transfer") & (F.col("section") == "header"))
    return h.select("file_path", field(1).alias("date_text"), sheet_date(field(1)).alias("trans_date"),
                    field(2).alias("src_branch"), field(3).alias("dst_branch"),
                    field(4).alias("src_wh"), field(5).alias("dst_wh")) \
        .join(files.select("file_path", "submitted_by", "submitter_branch_id"), "file_path", "left")


def transfer_endpoints(headers: DataFrame, locations: DataFrame) -> DataFrame:
    """Source and destination (branch, warehouse) of each transfer form.

    The source must belong to the uploader's branch unless the uploader is
    at head office (branch 1). Names compare ignoring case and trailing
    blanks; the lowest matching location wins. Across branches the
    destination location is -1.
    """
    locs = locations.filter(F.col("branch_name").isNotNull()).select(
        "location_id", "branch_id", name_key("branch_name").alias("_bk"), name_key("location_name").alias("_lk"))
    src = (headers.join(locs, (name_key("src_branch") == F.col("_bk")) & (name_key("src_wh") == F.col("_lk")))
           .filter((F.col("submitter_branch_id") == 1) | (F.col("branch_id") == F.col("submitter_branch_id")))
           .groupBy("file_path").agg(F.min(F.struct("location_id", "branch_id")).alias("_s")))
    dst = (headers.join(locs, (name_key("dst_branch") == F.col("_bk")) & (name_key("dst_wh") == F.col("_lk")))
           .groupBy("file_path").agg(F.min(F.struct("location_id", "branch_id")).alias("_d")))
    j = headers.select("file_path", "src_branch", "dst_branch").join(src, "file_path", "left") \
        .join(dst, "file_path", "left")
    dest_loc = F.when(F.col("_d").isNull(), F.lit(None)).when(
        F.col("src_branch") != F.col("dst_branch"), F.lit(-1)).otherwise(F.col("_d.location_id"))
    return j.select("file_path", F.col("_s.branch_id").alias("source_branch_id"),
                    F.col("_s.location_id").alias("source_location_id"),
                    F.col("_d.branch_id").alias("dest_branch_id"), dest_loc.cast("long").alias("dest_location_id"),
                    (F.col("_s").isNotNull() & F.col("_d").isNotNull()).alias("valid"))


def line_batches(lines: DataFrame, size: int = config.TRANSFER_LINES_PER_DOC) -> DataFrame:
    """Cut each file's lines, in sheet-row order, into groups of ``size``."""
    w = Window.partitionBy("file_path").orderBy("sheet_row")
    n = F.row_number().over(w)
    return (lines.withColumn("_n", n)
            .withColumn("batch", F.floor((F.col("_n") - 1) / size).cast("int"))
            .withColumn("batch_pos", (F.col("_n") - F.col("batch") * size).cast("int"))
            .drop("_n"))


def transfer_rejects(split: DataFrame, headers: DataFrame, endpoints: DataFrame, products: DataFrame) -> DataFrame:
    """Reject reasons of transfer files: invalid endpoints, bad date,
    unknown SKUs, non-numeric quantities."""
    bad_end = endpoints.filter(~F.col("valid")).select("file_path", F.lit(None).cast("int").alias("sheet_row"),
                                                      F.lit("invalid_endpoint").alias("reason"))
    bad_date = headers.filter(F.col("trans_date").isNull()).select(
        "file_path", F.lit(None).cast("int").alias("sheet_row"), F.lit("bad_date").alias("reason"))
    unknown = unknown_skus(split, products).filter(F.col("folder") == "transfer") \
        .select("file_path", "sheet_row", F.lit("unknown_sku").alias("reason"))
    bad_qty = form_line_rows(split, "transfer").filter(sheet_number(field(3)).isNull()) \
        .select("file_path", "sheet_row", F.lit("not_a_number").alias("reason"))
    return bad_end.unionByName(bad_date).unionByName(unknown).unionByName(bad_qty)


def transfer_orders(accepted_lines: DataFrame, headers: DataFrame, endpoints: DataFrame, products: DataFrame,
                    last_numbers: DataFrame, run_date, size: int = config.TRANSFER_LINES_PER_DOC) -> DataFrame:
    """Transfer documents of at most ``size`` lines, numbered 'TRPT' + yyMM
    of the run date, heads ordered by file then batch."""
    b = line_batches(accepted_lines.select("file_path", "sheet_row", "fields"), size)
    heads = b.select("file_path", "batch").distinct()
    heads = assign_numbers(heads, last_numbers, "pt", run_date, ["file_path", "batch"], "pt_number")
    prod = products.filter(F.col("sku").isNotNull()).groupBy(F.col("sku").alias("_sku")) \
        .agg(F.min("product_id").alias("product_id"))
    lines = (b.join(heads, ["file_path", "batch"])
             .join(headers.select("file_path", "trans_date", "submitted_by"), "file_path")
             .join(endpoints, "file_path")
             .join(prod, field(1) == F.col("_sku"), "left"))
    return lines.select(
        "file_path", "sheet_row", "pt_number", "trans_date", F.col("trans_date").alias("due_date"),
        F.col("source_branch_id").alias("origin_branch_id"), "dest_branch_id",
        F.col("source_location_id").alias("origin_location_id"), "dest_location_id", "product_id",
        sheet_number(field(3)).alias("qty"), F.col("submitted_by").alias("notes"),
        F.lit(config.PT_HEAD_STATUS).alias("head_status"), F.lit(config.PT_LINE_STATUS).alias("line_status"),
        "batch", "batch_pos")


def transfer_deliveries(transfers: DataFrame, layers: DataFrame, last_numbers: DataFrame, run_date) -> DataFrame:
    """A 'Transfer Request' delivery per transfer, numbered 'TRGDV' + yyMM of
    the run date in transfer-number order; each line costed FIFO (transfer
    variant, whole units) at the origin; nothing received yet."""
    heads = transfers.select("pt_number").distinct()
    heads = assign_numbers(heads, last_numbers, "tgdv", run_date, ["pt_number"], "gdv_number")
    demands = transfers.select("file_path", "sheet_row", "pt_number", "product_id",
                               F.col("origin_location_id").alias("location_id"), "qty")
    costed = fifo_unit_cost(demands, layers, "transfer")
    return costed.join(heads, "pt_number").select(
        "gdv_number", F.col("pt_number").alias("ref_number"), F.lit("Transfer Request").alias("delivery_type"),
        F.lit(-1).cast("long").alias("subject_id"), "file_path", "sheet_row", "product_id", "qty",
        F.lit(0).cast("decimal(18,6)").alias("received_qty"), "unit_cost",
        F.col("location_id").alias("origin_location_id"))
