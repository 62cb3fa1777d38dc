"""Catalog, vendor, product onboarding and promotion jobs."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeflow import config
from storeflow.functions.text import name_key
from storeflow.operators import catalog as ops
from storeflow.operators import promotions as promo
from storeflow.plans.forms import FormsRun, cells_from_workbooks
from storeflow.sources import sinks
from storeflow.sources.tables import Tables


def catalog_active(spark: SparkSession, tables_dir: str, creators=config.CATALOG_CREATORS,
                   min_id: int = config.CATALOG_MIN_ID) -> DataFrame:
    """The active catalog offered for lookups."""
    return ops.catalog_active(Tables(spark, tables_dir).product_master, creators, min_id)


def catalog_search(spark: SparkSession, tables_dir: str, term: str = "tops", field_name: str = "name",
                   mode: str = "contains") -> DataFrame:
    """Contains or prefix search within the active catalog."""
    return ops.catalog_search(catalog_active(spark, tables_dir), term, field_name, mode)


def supplier_search(spark: SparkSession, tables_dir: str, term: str = "jaya") -> DataFrame:
    """Suppliers whose name contains a term."""
    return ops.supplier_search(Tables(spark, tables_dir).supplier_master, term)


def _clean(run: FormsRun) -> DataFrame:
    return ops.product_rows_clean(run.lines("product"))


def product_rows_clean(spark: SparkSession, tables_dir: str, output_dir: str | None = None,
                       write_rejects: bool = True) -> DataFrame:
    """Cleaned new-product rows; invalid ones are written to the rejects."""
    out = _clean(FormsRun(spark, tables_dir))
    if write_rejects:
        rej = out.filter(~F.col("valid")).withColumn("reason", F.lit("missing_sku_or_name"))
        sinks.write_table(rej, f"{sinks.output_root(spark, output_dir)}/rejects/product_rows-{sinks.new_run_id()}")
    return out


def existing_skus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Master products whose SKU a new-product file reuses."""
    run = FormsRun(spark, tables_dir)
    return ops.existing_skus(_clean(run).filter("valid"), run.t.product_master)


def category_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The product group each valid new-product row names."""
    run = FormsRun(spark, tables_dir)
    return ops.category_match(_clean(run).filter("valid"), run.t.category_master)


class ProductImport:
    """The checks of new-product forms and the master rows of those that pass.

    With ``turns`` (``file_path``, ``turn``) files are taken one by one, and one
    that reuses a SKU added by an earlier file is refused as well."""

    def __init__(self, run: FormsRun, turns: DataFrame | None = None):
        t = run.t
        valid = _clean(run).filter("valid")
        matched = ops.category_match(valid, t.category_master)
        reuse = ops.existing_skus(valid, t.product_master).select(
            "file_path", F.lit("sku_exists").alias("reason"))
        nocat = matched.filter(F.col("category2_id").isNull()).select(
            "file_path", F.lit("unknown_category").alias("reason"))
        self.rejects = reuse.unionByName(nocat).distinct()
        if turns is not None:
            claims = valid.join(self.rejects, "file_path", "left_anti").join(turns, "file_path") \
                .select("file_path", "turn", name_key("sku").alias("key"))
            repeated = claims.join(ops.first_claims(claims), "turn", "left_anti")
            self.rejects = self.rejects.unionByName(repeated.select("file_path", F.lit("sku_exists").alias("reason")).distinct())
        accepted = valid.join(self.rejects, "file_path", "left_anti") \
            .join(matched.select("file_path", "sheet_row", "category2_id"), ["file_path", "sheet_row"])
        self.rows = ops.product_master_rows(accepted, t.product_master, t.category_master)
        self.payloads = ops.create_payload_full(self.rows)


def product_master_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parent, product and unit rows per accepted new SKU."""
    return ProductImport(FormsRun(spark, tables_dir)).rows.drop("price", "pos_category")


def product_create_payload(spark: SparkSession, tables_dir: str, profile: str = "full") -> DataFrame:
    """POS create object per product row: ``full`` (cleaned, valid rows),
    ``sheet`` (sparse, values as typed) or ``manual`` (sparse with barcode,
    type, tax and tracking flags, values upper-cased)."""
    run = FormsRun(spark, tables_dir)
    if profile == "full":
        rows = ops.create_payload_full(_clean(run).filter("valid"))
    elif profile == "sheet":
        rows = ops.create_payload_sheet(ops.sheet_values(run.lines("product")))
    elif profile == "manual":
        vals = ops.sheet_values(run.lines("product"))
        rows = ops.create_payload_manual(vals.select(
            "file_path", "sheet_row", *[F.upper(c).alias(c) for c in ("sku", "name", "pos_category")], "price"))
    else:
        raise ValueError(f"unknown profile {profile!r}")
    return rows.select("file_path", "sheet_row", "sku", "payload")


def product_update_payload(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sparse POS patch per product row."""
    ok, _ = ops.update_payload(ops.sheet_values(FormsRun(spark, tables_dir).lines("product")))
    return ok.select("file_path", "sheet_row", "sku", "payload")


@sinks.stage_tables()
def new_product_import(spark: SparkSession, tables_dir: str, target: str | None = None,
                       output_dir: str | None = None, run_id: str | None = None,
                       upload_dir: str | None = None) -> DataFrame:
    """Onboard new products: reject files reusing SKUs or naming unknown
    groups, append parent, product and unit rows as one committed run and
    queue one POS create request per accepted file in the outbox. Products of
    earlier runs into ``target`` count as known. Cells come from the workbooks
    in ``upload_dir`` when given."""
    root = sinks.output_root(spark, output_dir)
    target = target or f"{root}/new_products-{sinks.new_run_id()}"
    run_id = run_id or sinks.new_run_id()
    run = FormsRun(spark, tables_dir, cells_from_workbooks(spark, upload_dir, "product", root, run_id), store=True)
    run.extend_masters(target, run_id)
    imp = ProductImport(run)
    rows = sinks.cut_lineage(spark, imp.rows, f"new-products-{run_id}", output_dir)
    tables = master_tables(rows) | {"product_rows": rows}
    tables["rejected_files"] = imp.rejects
    sinks.document_sink(spark, tables, target, run_id)
    requests = ops.product_requests(ops.create_payload_full(rows))
    sinks.write_outbox(requests.withColumn("kind", F.lit("product")), f"{root}/outbox", run_id)
    out = sinks.read_committed(spark, target, "product_rows", rows.schema).filter(F.col("run_id") == run_id)
    return out.select("file_path", "sheet_row", "sku", "product_name", "category2_id", "parent_id", "product_id", "barcode")


def master_tables(rows: DataFrame) -> dict[str, DataFrame]:
    """New product rows as the tables of the masters that they extend."""
    zero = F.lit(0).cast("decimal(18,6)")
    return {
        "parent_categories": rows.select(F.col("parent_id").alias("category_id"), F.lit("parent").alias("level"),
                                         F.col("product_name").alias("category_name"), "flag_active"),
        "products": rows.select("product_id", "product_name", "sku", "parent_ref", "category_id", "category2_id",
                                "flag_active"),
        "product_units": rows.select("barcode", "product_id", F.lit(1).alias("uom_id"), F.lit(1).alias("qty"),
                                     *[zero.alias(c) for c in ("buy_price", "sell_price", "sell_price_before_tax")]),
    }


def _product_sheets(spark: SparkSession, tables_dir: str, upload_dir: str | None, output_dir, run_id: str) -> DataFrame:
    cells = cells_from_workbooks(spark, upload_dir, "product", sinks.output_root(spark, output_dir), run_id)
    return ops.sheet_values(FormsRun(spark, tables_dir, cells).lines("product"))


@sinks.stage_tables()
def pos_product_create_import(spark: SparkSession, tables_dir: str, output_dir: str | None = None,
                              run_id: str | None = None, upload_dir: str | None = None) -> DataFrame:
    """Sparse POS create requests, one per product sheet, written to the outbox."""
    run_id = run_id or sinks.new_run_id()
    vals = _product_sheets(spark, tables_dir, upload_dir, output_dir, run_id)
    req = ops.product_requests(ops.create_payload_sheet(vals)).select("file_path", "item_count", "body")
    return _to_outbox(spark, req, "product_create", output_dir, run_id)


@sinks.stage_tables()
def pos_product_update_import(spark: SparkSession, tables_dir: str, output_dir: str | None = None,
                              run_id: str | None = None, upload_dir: str | None = None) -> DataFrame:
    """Sparse POS update requests, one per product sheet, written to the
    outbox; rows whose price is not a number are rejected."""
    root = sinks.output_root(spark, output_dir)
    run_id = run_id or sinks.new_run_id()
    ok, rejects = ops.update_payload(_product_sheets(spark, tables_dir, upload_dir, output_dir, run_id))
    sinks.write_rejects(rejects.withColumn("run_id", F.lit(run_id)), f"{root}/rejects/product_updates")
    req = ops.product_requests(ok).select("file_path", "item_count", "body")
    return _to_outbox(spark, req, "product_update", output_dir, run_id)


def _to_outbox(spark, requests: DataFrame, kind: str, output_dir, run_id) -> DataFrame:
    path = f"{sinks.output_root(spark, output_dir)}/outbox-{kind}"
    sinks.write_outbox(requests, path, run_id)
    return spark.read.schema(requests.schema.add("run_id", "string")).parquet(path) \
        .filter(F.col("run_id") == run_id).drop("run_id")


@sinks.stage_tables()
def new_vendors(spark: SparkSession, tables_dir: str, output_dir: str | None = None,
                run_id: str | None = None, target: str | None = None) -> DataFrame:
    """New supplier rows for uploaded vendor names; rejected names are
    written with their reason and new rows appended to the supplier table in
    ``target``, whose earlier rows count as known."""
    root = sinks.output_root(spark, output_dir)
    run_id = run_id or sinks.new_run_id()
    run = FormsRun(spark, tables_dir, store=True)
    names = run.lines("vendor").select(F.element_at("fields", 1).alias("value"))
    target = target or f"{root}/suppliers-{run_id}"
    earlier = sinks.earlier_rows(spark, target, "suppliers", run_id)
    known = run.t.supplier_master
    rows, rejects = ops.new_vendors(names, known if earlier is None else known.unionByName(earlier, allowMissingColumns=True))
    sinks.write_rejects(rejects.withColumn("run_id", F.lit(run_id)), f"{root}/rejects/vendors")
    sinks.document_sink(spark, {"suppliers": rows}, target, run_id)
    return sinks.read_committed(spark, target, "suppliers", rows.schema).filter(F.col("run_id") == run_id).drop("run_id")


# --- promotions ---------------------------------------------------------------


def _parsed(run: FormsRun) -> DataFrame:
    return promo.promo_header_parse(run.headers("promotion").select("file_path", F.col("fields").alias("header")))


def promo_header_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed promotion headers."""
    return _parsed(FormsRun(spark, tables_dir))


def promo_rules(spark: SparkSession, tables_dir: str, run_date: _dt.date = config.PROMO_RUN_DATE,
                prefix: str | None = None) -> DataFrame:
    """One POS promotion payload per SKU row of the good promotion forms."""
    run = FormsRun(spark, tables_dir)
    return promo.promo_rules(run.lines("promotion"), _parsed(run), run_date, prefix)


def promotion_results(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """What each promotion sold and what its products sold in the equally long
    period before; written as a named table and a CSV with header."""
    run = FormsRun(spark, tables_dir)
    found = promo.promotion_results(promo.promotion_rows(run.lines("promotion"), _parsed(run)), run.t.staged_lines)
    return sinks.reported(spark, found, "promotion_results", output_dir)


@sinks.stage_tables()
def request_batches(spark: SparkSession, tables_dir: str, run_date: _dt.date = config.PROMO_RUN_DATE,
                    prefix: str | None = None, output_dir: str | None = None,
                    run_id: str | None = None) -> DataFrame:
    """Promotion requests of at most 100 items and one products request per
    file, written to the outbox."""
    run_id = run_id or sinks.new_run_id()
    run = FormsRun(spark, tables_dir)
    promos = promo.promotion_requests(promo.promo_rules(run.lines("promotion"), _parsed(run), run_date, prefix))
    prods = ops.product_requests(ops.create_payload_full(_clean(run).filter("valid")))
    req = promos.withColumn("kind", F.lit("promotion")).unionByName(prods.withColumn("kind", F.lit("product")))
    req = req.select("file_path", "kind", "request_no", "item_count", "body")
    return _to_outbox(spark, req, "batches", output_dir, run_id)


@sinks.stage_tables()
def promotion_import(spark: SparkSession, tables_dir: str, run_date: _dt.date = config.PROMO_RUN_DATE,
                     prefix: str | None = None, output_dir: str | None = None,
                     run_id: str | None = None, upload_dir: str | None = None) -> DataFrame:
    """Promotion forms to POS requests of at most 100 items; files with an
    unknown weekday or an unparsable date are rejected whole. Cells come from
    the workbooks in ``upload_dir`` when given."""
    root = sinks.output_root(spark, output_dir)
    run_id = run_id or sinks.new_run_id()
    run = FormsRun(spark, tables_dir, cells_from_workbooks(spark, upload_dir, "promotion", root, run_id))
    parsed = _parsed(run)
    sinks.write_rejects(parsed.filter("bad").select("file_path", F.lit("bad_header").alias("reason"),
                                                    F.lit(run_id).alias("run_id")), f"{root}/rejects/promotions")
    req = promo.promotion_requests(promo.promo_rules(run.lines("promotion"), parsed, run_date, prefix))
    return _to_outbox(spark, req, "promotions", output_dir, run_id)
