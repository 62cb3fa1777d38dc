"""Product catalog: lookups, new-product onboarding, vendors and POS payloads.

POS request objects are built as Spark structs and serialised with
``to_json`` (which drops NULL fields, giving the sparse objects the POS
expects), so payload building stays in the JVM.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storeflow import config
from storeflow.functions.text import name_key, nan_to_empty, trimmed
from storeflow.operators.numbering import surrogate_ids
from storeflow.sources.sinks import cut_lineage
from storeflow.sources.workbooks import field


def catalog_active(products: DataFrame, creators: Sequence[str] = config.CATALOG_CREATORS,
                   min_id: int = config.CATALOG_MIN_ID) -> DataFrame:
    """Active products offered for lookups: made by a listed creator at or
    above ``min_id``, or with a SKU longer than 11 characters (trailing
    blanks not counted)."""
    keep = (F.col("flag_active") == 1) & (
        (F.col("created_by").isin(list(creators)) & (F.col("product_id") >= min_id))
        | (F.length(F.rtrim("sku")) > config.CATALOG_LONG_SKU))
    return products.filter(keep).select("product_id", "sku", "product_name")


def catalog_search(catalog: DataFrame, term: str = "tops", field_name: str = "name",
                   mode: str = "contains") -> DataFrame:
    """Contains or prefix search on SKU or name, ignoring case."""
    c = F.lower(F.col("product_name" if field_name == "name" else "sku"))
    t = F.lower(F.lit(term))
    cond = c.contains(t) if mode == "contains" else c.startswith(t)
    return catalog.filter(cond)


def supplier_search(suppliers: DataFrame, term: str = "jaya") -> DataFrame:
    """Suppliers whose name contains ``term`` ignoring case (all for '')."""
    return suppliers.filter(F.lower("store_name").contains(term.lower())).select("supplier_id", "store_name")


def product_rows_clean(lines: DataFrame) -> DataFrame:
    """Trim every value, turn a whole 'nan' into '', upper-case SKU, name and
    both categories, keep the price as text; ``valid`` needs SKU and name."""
    v = {i: nan_to_empty(field(i)) for i in range(1, 6)}
    out = lines.select("file_path", "sheet_row", F.upper(v[1]).alias("sku"), F.upper(v[2]).alias("product_name"),
                       v[3].alias("price"), F.upper(v[4]).alias("erp_category"), F.upper(v[5]).alias("pos_category"))
    return out.withColumn("valid", (F.col("sku") != "") & (F.col("product_name") != ""))


def existing_skus(valid_rows: DataFrame, products: DataFrame) -> DataFrame:
    """Master products whose SKU a file reuses (ignoring case and trailing
    blanks); one row per file and product."""
    keys = valid_rows.select("file_path", name_key("sku").alias("_k")).distinct()
    prods = products.select("product_id", "sku", "product_name", name_key("sku").alias("_k"))
    return keys.join(prods, "_k").select("file_path", "product_id", "sku", "product_name").distinct()


def first_claims(claims: DataFrame) -> DataFrame:
    """The files that may add their SKUs when files are taken in turn and one
    that reuses a SKU of an earlier accepted file is refused whole.

    ``claims`` holds each file's ``turn`` (orderable, one per file) and ``key``
    values. Whether a file is refused depends on the fate of those before it, so
    the files are settled in waves: a file that is the first left for all its
    keys is accepted, then those left that share a key with it are refused.
    The first file left is accepted in each wave; files that share no key take one
    wave together. Returns the ``turn`` of the accepted files.
    """
    spark, accepted = claims.sparkSession, claims.select("turn").limit(0)
    left = cut_lineage(spark, claims.select("turn", "key").distinct(), "claims")
    while not left.isEmpty():
        first = left.groupBy("key").agg(F.min("turn").alias("first"))
        free = left.join(first, "key").groupBy("turn").agg(F.every(F.col("turn") == F.col("first")).alias("free")) \
            .filter("free").select("turn")
        won = cut_lineage(spark, free, "accepted-claims")
        taken = left.join(won, "turn", "left_semi").select("key").distinct()
        settled = left.join(taken, "key", "left_semi").select("turn").distinct()
        accepted = accepted.unionByName(won)
        left = cut_lineage(spark, left.join(settled, "turn", "left_anti"), "claims")
    return accepted


def category_match(valid_rows: DataFrame, categories: DataFrame) -> DataFrame:
    """Lowest 'group' category whose name ends with the row's ERP category,
    ignoring case; NULL for a blank category or no match.

    Written as an equi-join: every suffix of every group name is one row of
    a small table, and a row's category must equal one of them.
    """
    groups = categories.filter(F.col("level") == "group").select(
        "category_id", F.upper("category_name").alias("_name"))
    suffixes = groups.select(
        "category_id",
        F.explode(F.transform(F.sequence(F.lit(1), F.greatest(F.length("_name"), F.lit(1))),
                              lambda i: F.substring(F.col("_name"), i, 1 << 20))).alias("_sfx")) \
        .groupBy("_sfx").agg(F.min("category_id").alias("category2_id"))
    rows = valid_rows.select("file_path", "sheet_row", "erp_category")
    j = rows.join(suffixes, (F.upper("erp_category") == F.col("_sfx")) & (F.col("erp_category") != ""), "left")
    return j.select("file_path", "sheet_row", "erp_category", "category2_id")


def product_master_rows(rows: DataFrame, products: DataFrame, categories: DataFrame) -> DataFrame:
    """Per accepted row: a new 'parent' category, a product pointing at it
    and a unit row with barcode 'RW1-<product id>-1'. New ids are
    consecutive above the current maxima."""
    max_cat = categories.agg(F.max("category_id")).scalar()
    max_prod = products.agg(F.max("product_id")).scalar()
    r = surrogate_ids(rows, max_cat, ["file_path"], ["sheet_row"], "parent_id")
    r = r.withColumn("product_id", F.col("parent_id") - F.coalesce(max_cat, F.lit(0)) + F.coalesce(max_prod, F.lit(0)))
    return r.select(
        "file_path", "sheet_row", "sku", "product_name", "parent_id", F.col("product_id").cast("long"),
        F.lit(1).cast("long").alias("category_id"), "category2_id",
        F.col("parent_id").cast("string").alias("parent_ref"),
        F.concat(F.lit("RW1-"), F.col("product_id").cast("long").cast("string"), F.lit("-1")).alias("barcode"),
        F.lit(1).alias("flag_active"), "price", "pos_category")


def _json_with(obj_json: Column, key: str, value_json: Column) -> Column:
    """Append ``"key": value`` (value already JSON) to a JSON object text."""
    return F.concat(F.substring(obj_json, F.lit(1), F.length(obj_json) - 1),
                    F.when(obj_json == "{}", F.lit("")).otherwise(F.lit(",")),
                    F.lit(f'"{key}":'), value_json, F.lit("}"))


def create_payload_full(rows: DataFrame) -> DataFrame:
    """Full POS create object of a cleaned, valid product row. ``price`` is
    the price text as given, or the number 0 when empty."""
    obj = F.to_json(F.struct(
        F.col("sku").alias("sku"), F.col("product_name").alias("name"),
        F.col("pos_category").alias("product_type"), F.col("sku").alias("barcode"),
        F.lit(True).alias("continue_selling_when_sold_out"), F.lit(True).alias("taxable"),
        F.lit(True).alias("track_inventory"), F.lit("standard").alias("type"),
        F.lit(False).alias("require_shipping"), F.lit(False).alias("need_scale"),
        F.lit("pcs").alias("unit_of_measurement"), F.lit(True).alias("is_active")))
    price = F.when(F.col("price") == "", F.lit("0")).otherwise(
        F.regexp_extract(F.to_json(F.array(F.col("price"))), r"^\[(.*)\]$", 1))
    return rows.withColumn("payload", _json_with(obj, "price", price))


def sheet_values(lines: DataFrame) -> DataFrame:
    """Product sheet rows with trimmed values ('nan' as empty), not upper-cased."""
    v = {i: nan_to_empty(field(i)) for i in range(1, 6)}
    return lines.select("file_path", "sheet_row", v[1].alias("sku"), v[2].alias("name"), v[3].alias("price"),
                        v[4].alias("erp_category"), v[5].alias("pos_category"))


def _nonempty(c: str) -> Column:
    return F.when(F.col(c) != "", F.col(c))


def create_payload_sheet(vals: DataFrame) -> DataFrame:
    """Sparse POS create object of a sheet row with a SKU: SKU and two flags,
    plus name, product type and price text when present."""
    obj = F.to_json(F.struct(
        F.col("sku").alias("sku"), F.lit(True).alias("continue_selling_when_sold_out"),
        F.lit(True).alias("is_active"), _nonempty("name").alias("name"),
        _nonempty("pos_category").alias("product_type"), _nonempty("price").alias("price")))
    return vals.filter(F.col("sku") != "").withColumn("payload", obj)


def create_payload_manual(rows: DataFrame) -> DataFrame:
    """Sparse POS create object for products keyed in by hand (one row
    each, values already upper-cased and trimmed): SKU as barcode, standard
    type, taxable and tracked, plus name, product type and price text when
    present. Rows without a SKU are skipped."""
    obj = F.to_json(F.struct(
        F.col("sku").alias("sku"), F.col("sku").alias("barcode"), F.lit("standard").alias("type"),
        F.lit(True).alias("taxable"), F.lit(True).alias("track_inventory"),
        F.lit(True).alias("continue_selling_when_sold_out"), F.lit(True).alias("is_active"),
        _nonempty("name").alias("name"), _nonempty("pos_category").alias("product_type"),
        _nonempty("price").alias("price")))
    return rows.filter(F.col("sku") != "").withColumn("payload", obj)


def update_payload(vals: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Sparse POS patch per sheet row with a SKU: SKU and two flags, plus
    name, numeric price and product type when present. Rows whose price is
    present but not a number are returned separately as rejects."""
    plain = F.col("price").rlike(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$")  # a cast would also take NaN, Infinity and 5d
    price_num = F.when(plain, F.col("price").try_cast("double"))
    rows = vals.filter(F.col("sku") != "")
    bad = (F.col("price") != "") & price_num.isNull()
    obj = F.to_json(F.struct(
        F.col("sku").alias("sku"), F.lit(True).alias("continue_selling_when_sold_out"),
        F.lit(True).alias("is_active"), _nonempty("name").alias("name"),
        F.when(F.col("price") != "", price_num).alias("price"),
        _nonempty("pos_category").alias("product_type")))
    ok = rows.filter(~bad).withColumn("payload", obj)
    rejects = rows.filter(bad).select("file_path", "sheet_row", "sku", F.lit("price_not_a_number").alias("reason"))
    return ok, rejects


def product_requests(payloads: DataFrame) -> DataFrame:
    """One ``{"products": [...]}`` request per file, payloads in sheet-row
    order. A request is one uploaded file, so its size is bounded by the
    upload, not by the data volume."""
    g = payloads.groupBy("file_path").agg(
        F.sort_array(F.collect_list(F.struct("sheet_row", "payload"))).alias("_p"))
    items = F.transform("_p", lambda x: x["payload"])
    return g.select("file_path", F.lit(0).alias("request_no"), F.size(items).cast("int").alias("item_count"),
                    F.concat(F.lit('{"products":['), F.array_join(items, ","), F.lit("]}")).alias("body"))


def new_vendors(names: DataFrame, suppliers: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Supplier rows for uploaded vendor names that are new.

    Names are trimmed and upper-cased; blanks are dropped and repeats count
    once. A name already in the master (ignoring case and trailing blanks)
    is rejected. New ids continue above the highest supplier id in binary
    order of the name, numbered per group of names that start alike. Returns
    ``(new_rows, rejects)``.
    """
    cleaned = names.select(F.upper(trimmed("value")).alias("store_name")).filter(F.col("store_name") != "").distinct()
    known = suppliers.select(name_key("store_name").alias("_k")).distinct()
    fresh = cleaned.join(known, F.col("store_name") == F.col("_k"), "left_anti")
    rejects = cleaned.join(known, F.col("store_name") == F.col("_k"), "left_semi") \
        .withColumn("reason", F.lit("already_exists"))
    current = suppliers.agg(F.max("supplier_id")).scalar()
    rows = surrogate_ids(fresh.withColumn("_start", F.substring("store_name", 1, 6)), current, ["_start"],
                         ["store_name"], "supplier_id")
    return rows.select("supplier_id", "store_name", F.lit(1).alias("flag_active")), rejects
