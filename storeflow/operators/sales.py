"""Daily sales: from staged POS lines to per store-day product rows and totals.

The staging table holds one row per order line with its order header
repeated. Posting works per store and day: pending lines are resolved to ERP
masters, rolled up per day, store and product, and summed per store-day.
Every operator handles all stores and days at once.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storeflow import config
from storeflow.functions.text import name_key

DAILY_KEYS = [
    "sales_date", "branch_id", "location_id", "customer_id", "customer_location_id",
    "outlet_name", "product_id", "pos_product_id", "sku",
]


def branch_names(locations: DataFrame) -> DataFrame:
    """One name per branch id (the least, if its locations spell it differently)."""
    return (locations.filter(F.col("branch_name").isNotNull())
            .groupBy("branch_id").agg(F.min("branch_name").alias("branch_name")))


def store_scope(locations: DataFrame, brand: str = config.DEFAULT_BRAND,
                skip: Sequence[str] = ()) -> DataFrame:
    """Branches a posting run covers: name contains ``brand`` ignoring case,
    minus ``skip`` (names compared ignoring case and trailing blanks).

    ``name_rank`` is the 1-based position in binary order of branch_name,
    ties by branch_id; it is the order in which store-days are numbered.
    The branch master is small and fixed, so the rank window runs in one task.
    """
    branches = (locations.filter(F.col("branch_name").isNotNull())
                .select("branch_id", "branch_name").distinct())
    kept = branches.filter(F.upper("branch_name").contains(brand.upper()))
    if skip:
        kept = kept.filter(~name_key("branch_name").isin([s.rstrip().upper() for s in skip]))
    w = Window.orderBy("branch_name", "branch_id")
    return kept.withColumn("name_rank", F.row_number().over(w))


def ordered_within(staged: DataFrame, start_date, end_date) -> DataFrame:
    """Staged lines ordered from ``start_date`` to ``end_date``, both included; None sets no limit."""
    if start_date is not None:
        staged = staged.filter(F.col("order_date") >= F.lit(str(start_date)).cast("date").cast("timestamp_ntz"))
    if end_date is not None:
        staged = staged.filter(F.col("order_date") < F.date_add(F.lit(str(end_date)).cast("date"), 1).cast("timestamp_ntz"))
    return staged


def pending_sales_lines(staged: DataFrame, scope: DataFrame,
                        start_date: dt.date | str | None = config.DEFAULT_START_DATE,
                        end_date: dt.date | str | None = config.DEFAULT_END_DATE) -> DataFrame:
    """Staged lines still to post: ``is_sync`` NULL, ``base_price`` above the
    gift price, order date in ``[start_date, end_date]`` (None: no limit) and
    outlet in scope.

    The date test is a half-open timestamp range on ``order_date`` so that it
    reaches the Parquet scan as a pushed filter. Adds ``sales_date``.
    """
    lines = ordered_within(staged, start_date, end_date).filter(
        F.col("is_sync").isNull() & (F.col("base_price") > F.lit(config.GIFT_PRICE_MAX)))
    names = scope.select(name_key("branch_name").alias("_scope_key")).distinct()
    return (lines.join(names, name_key("outlet_name") == F.col("_scope_key"), "left_semi")
            .withColumn("sales_date", F.to_date("order_date")))


def _shop_locations(locations: DataFrame) -> DataFrame:
    return (locations.filter((F.col("location_code") == "001") & F.col("branch_name").isNotNull())
            .select(F.col("branch_id"), F.col("location_id"),
                    name_key("branch_name").alias("_branch_key")))


def _cash_customers(customers: DataFrame) -> DataFrame:
    """(branch_id, customer_id, customer_location_id) of each branch's cash
    customer: the customer whose website, trimmed, reads as the branch id,
    with every site of that customer."""
    owners = (customers.select(
        F.trim("website").try_cast("bigint").alias("_web_branch"), "customer_id")
        .filter(F.col("_web_branch").isNotNull()).distinct())
    sites = customers.select("customer_id", "customer_location_id")
    return owners.join(sites, "customer_id")


def sales_master_join(pending: DataFrame, products: DataFrame, locations: DataFrame,
                      customers: DataFrame) -> DataFrame:
    """Resolve pending lines to ERP product, branch, shop location ('001'),
    cash customer and customer location. All matches are required; several
    matching products or customer sites multiply the line.

    Masters are small dimension tables; adaptive execution broadcasts them
    when their measured size is under the broadcast threshold and falls back
    to a shuffle join otherwise.
    """
    prod = products.select(F.col("product_id"), F.col("sku").alias("master_sku"),
                           name_key("sku").alias("_sku_key"))
    shop = _shop_locations(locations)
    cust = _cash_customers(customers)
    return (pending
            .join(prod, name_key(pending["sku"]) == prod["_sku_key"])
            .join(shop, name_key(pending["outlet_name"]) == shop["_branch_key"])
            .join(cust, F.col("branch_id") == cust["_web_branch"])
            .drop("_sku_key", "_branch_key", "_web_branch"))


def with_missing_master(lines: DataFrame, products: DataFrame, locations: DataFrame, customers: DataFrame) -> DataFrame:
    """``lines`` with ``missing``, the first master that lacks them: product,
    branch or customer; NULL if ``sales_master_join`` finds all."""
    prod = products.select(name_key("sku").alias("_sku_key")).distinct()
    shop = _shop_locations(locations)
    cust = _cash_customers(customers).select("_web_branch").distinct()
    has_shop = shop.join(cust, shop["branch_id"] == cust["_web_branch"], "left") \
        .groupBy("_branch_key").agg(F.max(F.col("_web_branch").isNotNull()).alias("_has_cust"))
    missing = (F.when(F.col("_has_prod").isNull(), F.lit("product"))
               .when(F.col("_branch_key").isNull(), F.lit("branch"))
               .when(~F.col("_has_cust"), F.lit("customer")))
    return (lines
            .join(prod.withColumn("_has_prod", F.lit(True)), name_key(lines["sku"]) == F.col("_sku_key"), "left")
            .join(has_shop, name_key(lines["outlet_name"]) == has_shop["_branch_key"], "left")
            .withColumn("missing", missing).drop("_sku_key", "_has_prod", "_branch_key", "_has_cust"))


def sales_master_rejects(pending: DataFrame, products: DataFrame, locations: DataFrame,
                         customers: DataFrame) -> DataFrame:
    """Pending lines that match nothing in one of the masters, with the
    first missing master as ``missing``."""
    return with_missing_master(pending, products, locations, customers).filter(F.col("missing").isNotNull()) \
        .select("id", "order_id", "sales_date", "outlet_name", "sku", "missing")


def open_line_report(lines: DataFrame, scope: DataFrame, products: DataFrame, locations: DataFrame, customers: DataFrame) -> DataFrame:
    """What became of the open ``lines`` (staged lines not posted before, with
    ``is_new``) in a posting run over all dates, per day and outlet.

    Each counts once: as free (a gift or no price), out of scope (an outlet
    that isn't posted), unmatched (a master lacks it) or posted.
    """
    names = scope.select(name_key("branch_name").alias("_scope_key")).distinct()
    slim = lines.select("sku", "outlet_name", "base_price", "subtotal_detail", "is_new", F.to_date("order_date").alias("sales_date"))
    judged = with_missing_master(slim, products, locations, customers).join(names, name_key("outlet_name") == F.col("_scope_key"), "left")
    fate = (F.when(F.coalesce(F.col("base_price") <= config.GIFT_PRICE_MAX, F.lit(True)), "free")
            .when(F.col("_scope_key").isNull(), "out_of_scope").when(F.col("missing").isNotNull(), "unmatched").otherwise("posted"))
    return judged.withColumn("fate", fate).groupBy("sales_date", "outlet_name").agg(
        F.count(F.lit(1)).alias("open_lines"), F.count_if("is_new").alias("new_lines"),
        *[F.count_if(F.col("fate") == f).alias(f) for f in ("free", "out_of_scope", "unmatched", "posted")],
        F.coalesce(F.sum(F.when(F.col("fate") == "posted", F.col("subtotal_detail"))), F.lit(0)).cast("decimal(28,6)").alias("posted_amount"))


def daily_product_sales(joined: DataFrame) -> DataFrame:
    """Per day, store, customer site and product: net unit price, quantity,
    gross, points and vouchers.

    price = round((sum(subtotal) - sum(tax)) / sum(qty), 2), NULL when the
    quantity sums to 0; other amounts are rounded sums. Rounding is half up.
    Map-side partial aggregation keeps a busy outlet from shuffling its raw
    lines.
    """
    g = (joined
         .withColumn("pos_product_id", F.col("product_id_pos"))
         .groupBy("sales_date", "branch_id", "location_id", "customer_id", "customer_location_id",
                  "outlet_name", "product_id", "pos_product_id", F.col("master_sku").alias("sku"))
         .agg(F.sum("subtotal_detail").alias("_sub"), F.sum("tax_amount").alias("_tax"),
              F.sum("quantity").alias("_qty"),
              F.sum(F.coalesce("amount_point", F.lit(0))).alias("_pt"),
              F.sum(F.coalesce("amount_voucher", F.lit(0))).alias("_vc")))
    return g.select(
        *DAILY_KEYS,
        F.round(F.try_divide(F.col("_sub") - F.col("_tax"), F.col("_qty")), 2)
        .cast("decimal(18,2)").alias("price"),
        F.col("_qty").cast("decimal(18,6)").alias("qty"),
        F.round("_sub", 2).cast("decimal(18,2)").alias("tot_price"),
        F.round("_pt", 2).cast("decimal(18,2)").alias("amt_point"),
        F.round("_vc", 2).cast("decimal(18,2)").alias("amt_voucher"),
    )


def store_day_totals(daily: DataFrame) -> DataFrame:
    """Per store-day: grand total and the point and voucher discount net of VAT.

    pv = sum(points) + sum(vouchers) over the rounded daily rows;
    grand_total = sum(gross) - pv; discount = round(bround(pv, 0) / 1.11, 2).
    Also carries the head's customer, customer site and shop location (the
    least of each) for documents that need one per store-day.
    """
    g = daily.groupBy("sales_date", "branch_id").agg(
        F.sum("tot_price").alias("_gross"), F.sum("amt_point").alias("_pt"),
        F.sum("amt_voucher").alias("_vc"), F.count(F.lit(1)).alias("line_count"),
        F.min("customer_id").alias("head_customer_id"),
        F.min("customer_location_id").alias("head_customer_location_id"),
        F.min("location_id").alias("head_location_id"))
    pv = F.col("_pt") + F.col("_vc")
    return g.select(
        "sales_date", "branch_id",
        (F.col("_gross") - pv).cast("decimal(18,2)").alias("grand_total"),
        F.round(F.bround(pv, 0) / F.lit(config.VAT_FACTOR).cast("decimal(3,2)"), 2)
        .cast("decimal(18,2)").alias("discount"),
        "line_count", "head_customer_id", "head_customer_location_id", "head_location_id")


def invoice_totals(daily: DataFrame, totals: DataFrame) -> DataFrame:
    """Per store-day invoice total: (sum(price * qty) - discount) * 1.11,
    rounded half up to 6 places; rows with a NULL price add nothing."""
    s = daily.groupBy("sales_date", "branch_id").agg(
        F.coalesce(F.sum(F.col("price") * F.col("qty")), F.lit(0)).alias("_net"))
    t = totals.select("sales_date", "branch_id", "discount")
    return s.join(t, ["sales_date", "branch_id"]).select(
        "sales_date", "branch_id",
        F.round((F.col("_net") - F.col("discount")) * F.lit(config.VAT_FACTOR).cast("decimal(3,2)"), 6)
        .cast("decimal(18,6)").alias("invoice_total"))


def mark_synced(staged: DataFrame, posted: DataFrame, scope: str = "store_day") -> DataFrame:
    """Flag staged lines as posted.

    ``posted`` holds the posted daily rows (sales_date, outlet_name,
    pos_product_id, sku). A line with ``is_sync`` NULL becomes true when its
    date and outlet match a posted group and, for scope ``product``, its POS
    product id, or for ``sku``, its SKU (ignoring case and trailing blanks).
    ``store_day`` also flags lines that never posted (gifts, unknown SKUs).
    Returns ``id``, ``is_sync`` and ``newly_synced``.
    """
    keys = [F.col("sales_date").alias("_d"), name_key("outlet_name").alias("_o")]
    line_keys = [F.to_date("order_date"), name_key("outlet_name")]
    if scope == "product":
        keys.append(F.col("pos_product_id").alias("_k"))
        line_keys.append(F.col("product_id"))
    elif scope == "sku":
        keys.append(name_key("sku").alias("_k"))
        line_keys.append(name_key("sku"))
    elif scope != "store_day":
        raise ValueError(f"unknown scope {scope!r}")
    groups = posted.select(*keys).distinct().withColumn("_hit", F.lit(True))
    names = [c for c in groups.columns if c != "_hit"]
    cond = [lk == F.col(n) for lk, n in zip(line_keys, names)]
    cond_all = cond[0]
    for c in cond[1:]:
        cond_all = cond_all & c
    j = staged.select("id", "is_sync", "order_date", "outlet_name", "product_id", "sku") \
        .join(groups, cond_all, "left")
    newly = F.col("is_sync").isNull() & F.coalesce(F.col("_hit"), F.lit(False))
    return j.select("id", F.when(newly, F.lit(True)).otherwise(F.col("is_sync")).alias("is_sync"),
                    newly.alias("newly_synced"))


def master_key_check(products: DataFrame, locations: DataFrame, customers: DataFrame) -> DataFrame:
    """Master keys that would multiply sales rows when posting."""
    sku = (products.filter(F.col("sku").isNotNull())
           .groupBy(name_key("sku").alias("key_value"))
           .agg(F.countDistinct("product_id").alias("ids"))
           .withColumn("check", F.lit("sku")))
    branch = (locations.filter(F.col("branch_name").isNotNull())
              .groupBy(name_key("branch_name").alias("key_value"))
              .agg(F.countDistinct("branch_id").alias("ids"))
              .withColumn("check", F.lit("branch_name")))
    sites = (customers.filter(F.col("customer_id").isNotNull())
             .groupBy(F.col("customer_id").cast("string").alias("key_value"))
             .agg(F.countDistinct("customer_location_id").alias("ids"))
             .withColumn("check", F.lit("customer_sites")))
    web = (customers.select(F.trim("website").try_cast("bigint").alias("_b"), "customer_id")
           .filter(F.col("_b").isNotNull())
           .groupBy(F.col("_b").cast("string").alias("key_value"))
           .agg(F.countDistinct("customer_id").alias("ids"))
           .withColumn("check", F.lit("website")))
    out = sku.unionByName(branch).unionByName(sites).unionByName(web)
    return out.filter(F.col("ids") >= 2).select("check", "key_value", F.col("ids").cast("long"))


def staged_duplicate_orders(staged: DataFrame) -> DataFrame:
    """Orders with an order line staged more than once (edited copies that
    would be posted twice)."""
    per_line = staged.groupBy("order_id", "order_detail_id").agg(
        F.count(F.lit(1)).alias("_n"),
        (F.min("quantity") != F.max("quantity")).alias("_qd"),
        F.min("created_at").alias("_c0"), F.max("created_at").alias("_c1"),
        F.count(F.when(F.col("is_sync") == F.lit(True), 1)).alias("_posted"))
    per_order = per_line.groupBy("order_id").agg(
        F.max("_n").alias("copies"), F.min("_c0").alias("first_created_at"),
        F.max("_c1").alias("last_created_at"),
        F.coalesce(F.max("_qd"), F.lit(False)).alias("qty_differs"),
        F.sum("_posted").alias("posted_rows"))
    return per_order.filter(F.col("copies") > 1).select(
        "order_id", F.col("copies").cast("long"), "first_created_at", "last_created_at",
        "qty_differs", F.col("posted_rows").cast("long"))
