"""Stock: on-hand quantities, valuation, shortages, open transfers and FIFO cost."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storeflow import config
from storeflow.operators.sales import branch_names
from storeflow.sources.sinks import cut_lineage

KEY = ["product_id", "location_id"]


def closing_balances(stock_card: DataFrame, month_end, earlier: DataFrame | None = None) -> DataFrame:
    """Quantities in and out per product and location up to ``month_end``, a date.

    ``earlier`` holds the balances of an earlier closing; only movements that
    these leave out are then summed. Each balance notes the date it was closed
    for and the highest movement id there was, see ``movements_since``.
    """
    upto = F.lit(str(month_end)).cast("date")
    new = stock_card if earlier is None else movements_since(stock_card, earlier)
    last = stock_card.agg(F.max("card_id")).scalar()
    return _balances(new.filter(F.col("trans_date") < F.date_add(upto, 1).cast("timestamp_ntz")), earlier) \
        .select(*KEY, "in_qty", "out_qty", upto.alias("closed_on"), last.alias("last_card_id"))


def movements_since(stock_card: DataFrame, balances: DataFrame) -> DataFrame:
    """Movements that ``balances`` don't hold: dated after the closing, or
    entered after it with an earlier date. Both bounds are constants by the time
    the ledger is scanned, so row groups of closed months are skipped."""
    closed, last = balances.agg(F.max("closed_on"), F.max("last_card_id")).first()
    if closed is None:
        return stock_card
    after = F.date_add(F.lit(str(closed)).cast("date"), 1).cast("timestamp_ntz")
    return stock_card.filter((F.col("trans_date") >= after) | (F.col("card_id") > last))


def _balances(movements: DataFrame, balances: DataFrame | None) -> DataFrame:
    rows = movements.select(*KEY, "in_qty", "out_qty")
    if balances is not None:
        rows = rows.unionByName(balances.select(*KEY, "in_qty", "out_qty"))
    return rows.groupBy(*KEY).agg(*[F.sum(c).cast("decimal(28,6)").alias(c) for c in ("in_qty", "out_qty")])


def stock_on_hand(stock_card: DataFrame, balances: DataFrame | None = None) -> DataFrame:
    """Quantity on hand per product and location over the whole ledger:
    sum(in) - sum(out), 0 when either sum has no value. With ``balances``
    (``closing_balances``) only later movements are read. Partial aggregation
    runs before the shuffle, so popular products do not skew it."""
    later = stock_card if balances is None else movements_since(stock_card, balances)
    on_hand = F.coalesce(F.col("in_qty") - F.col("out_qty"), F.lit(0)).cast("decimal(18,6)")
    return _balances(later, balances).select(*KEY, on_hand.alias("on_hand"))


def running_totals(rows: DataFrame, keys: list[str], order: list[str], amount: str, out: str,
                   start: DataFrame | None = None) -> DataFrame:
    """``rows`` with ``out``, the sum of ``amount`` over the earlier rows of the same key.

    ``start`` (``keys`` and ``amount``) is what each key's sum begins with. The
    rows are dealt out by ranges of key and order, so a busy key spans many
    tasks; a sum over its ranges, one row each, is added to the sum within.
    """
    spark = rows.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # The ranges come from a sample, so they are written once and only read from here on.
    dealt = cut_lineage(spark, rows.repartitionByRange(parts, *keys, *order).withColumn("_range", F.spark_partition_id()), "ranges")
    earlier = lambda *by: Window.partitionBy(*by).rowsBetween(Window.unboundedPreceding, -1)
    total = lambda c, w: F.coalesce(F.sum(c).over(w), F.lit(0)).cast("decimal(38,6)")
    sums = dealt.groupBy(*keys, "_range").agg(F.sum(amount).alias("_sum"))
    before = sums.withColumn("_before", total("_sum", earlier(*keys).orderBy("_range"))).drop("_sum")
    if start is not None:
        before = before.join(start.withColumnRenamed(amount, "_start"), keys, "left") \
            .withColumn("_before", F.col("_before") + F.coalesce("_start", F.lit(0))).drop("_start")
    within = dealt.withColumn("_within", total(amount, earlier(*keys, "_range").orderBy(*order)))
    return within.join(before, [*keys, "_range"]) \
        .withColumn(out, (F.col("_within") + F.col("_before")).cast("decimal(38,6)")).drop("_range", "_within", "_before")


def stock_ageing(stock_card: DataFrame, as_of) -> DataFrame:
    """What is left of each receipt once all issues up to the day ``as_of``
    have used up the oldest receipts, with its age and value.

    Everything issued starts the running total of receipts below zero; a
    receipt is used up as far as the total after it stays there.
    """
    day = F.lit(str(as_of)).cast("date")
    card = stock_card.filter(F.col("trans_date") < F.date_add(day, 1).cast("timestamp_ntz"))
    issued = F.coalesce("out_qty", F.lit(0)) + F.when(F.col("in_qty") < 0, -F.col("in_qty")).otherwise(0)
    start = card.groupBy(*KEY).agg(F.least(-F.sum(issued), F.lit(0)).alias("in_qty"))
    receipts = card.filter("in_qty > 0").select("card_id", *KEY, "trans_date", "in_qty", "hpp")
    placed = running_totals(receipts, KEY, ["trans_date", "card_id"], "in_qty", "before", start)
    left = F.least("in_qty", F.col("before") + F.col("in_qty")).cast("decimal(18,6)")
    received = F.col("trans_date").cast("date")
    return placed.withColumn("remaining", left).filter("remaining > 0").select(
        "card_id", *KEY, received.alias("received"), F.date_diff(day, received).alias("age_days"), "remaining",
        F.round(F.col("remaining") * F.col("hpp"), 6).cast("decimal(38,6)").alias("value"))


def stock_movements(stock_card: DataFrame) -> DataFrame:
    """Monthly movement summary per product, location and movement type:
    quantities in and out, their cost value (quantity times unit cost, NULL
    costs adding nothing) and the number of ledger rows. Partial
    aggregation runs before the shuffle."""
    month = F.trunc(F.col("trans_date").cast("date"), "month")
    return stock_card.groupBy("product_id", "location_id", month.alias("month"), "trans_type").agg(
        F.sum("in_qty").cast("decimal(28,6)").alias("in_qty"),
        F.sum("out_qty").cast("decimal(28,6)").alias("out_qty"),
        F.coalesce(F.sum(F.col("in_qty") * F.col("hpp")), F.lit(0)).cast("decimal(38,6)").alias("in_value"),
        F.coalesce(F.sum(F.col("out_qty") * F.col("hpp")), F.lit(0)).cast("decimal(38,6)").alias("out_value"),
        F.count(F.lit(1)).alias("movements"))


def product_display(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Products with type and group names; the display name is the parent
    category's name when ``parent_ref`` names an existing parent."""
    types = categories.filter(F.col("level") == "type") \
        .select(F.col("category_id").alias("_tid"), F.col("category_name").alias("category_name"))
    groups = categories.filter(F.col("level") == "group") \
        .select(F.col("category_id").alias("_gid"), F.col("category_name").alias("category2_name"))
    parents = categories.filter(F.col("level") == "parent") \
        .select(F.col("category_id").alias("_pid"), F.col("category_name").alias("_parent_name"))
    p = products.withColumn("_pref", F.trim("parent_ref").try_cast("bigint"))
    j = (p.join(types, p["category_id"] == types["_tid"], "left")
         .join(groups, p["category2_id"] == groups["_gid"], "left")
         .join(parents, p["_pref"] == parents["_pid"], "left"))
    return j.select("product_id", "sku",
                    F.coalesce("_parent_name", "product_name").alias("product_name"),
                    "category_name", "category2_name")


def stock_valuation(stock_card: DataFrame, display: DataFrame, locations: DataFrame,
                    brand: str = config.DEFAULT_BRAND) -> DataFrame:
    """Quantity and value per SKU, display name, branch, location, type and
    group for locations of branches whose name contains ``brand``.

    Zero (or NULL) quantities are dropped; negative ones are kept. The ledger
    is summed per product and location before it meets the masters.
    """
    locs = locations.filter(F.upper("branch_name").contains(brand.upper())) \
        .select("location_id", "branch_name", "location_name")
    card = stock_card.groupBy("product_id", "location_id").agg(
        F.sum(F.col("in_qty") - F.col("out_qty")).alias("qty"),
        F.sum(F.col("in_qty") * F.col("hpp") - F.col("out_qty") * F.col("hpp")).alias("value"))
    j = card.join(display, "product_id").join(locs, "location_id")
    g = j.groupBy("sku", "product_name", "branch_name", "location_name",
                  "category2_name", "category_name").agg(F.sum("qty").alias("qty"), F.sum("value").alias("value"))
    return g.filter(F.col("qty") != 0).select(
        "sku", "product_name", "branch_name", "location_name", "category2_name", "category_name",
        F.col("qty").cast("decimal(18,6)").alias("qty"),
        F.col("value").cast("decimal(38,6)").alias("value"))


def pending_transfers(erp_docs: DataFrame, locations: DataFrame, products: DataFrame,
                      brand: str = config.DEFAULT_BRAND) -> DataFrame:
    """Open transfer lines leaving a brand's branches that no 'Transfer
    Request' delivery of such a branch references yet.

    A plain anti join: a delivery with a NULL reference excludes nothing
    (``NOT IN`` would empty the whole report).
    """
    names = branch_names(locations)
    brand_branches = names.filter(F.upper("branch_name").startswith(brand.upper()))
    origin = brand_branches.select(F.col("branch_id").alias("_ob"), F.col("branch_name").alias("origin_branch"))
    dest = names.select(F.col("branch_id").alias("_db"), F.col("branch_name").alias("destination_branch"))
    prods = products.select(F.col("product_id").alias("_p"), "product_name")
    pt = erp_docs.filter((F.col("doc_type") == "PT") & (F.col("head_status") != 2))
    picked = (erp_docs.filter((F.col("doc_type") == "GDV") & (F.col("delivery_type") == "Transfer Request")
                              & F.col("ref_num").isNotNull())
              .join(brand_branches.select("branch_id"), "branch_id", "left_semi")
              .select(F.col("ref_num").alias("_ref")).distinct())
    j = (pt.join(origin, pt["branch_id"] == origin["_ob"])
         .join(dest, pt["dest_branch_id"] == dest["_db"])
         .join(prods, pt["product_id"] == prods["_p"])
         .join(picked, pt["trans_num"] == picked["_ref"], "left_anti"))
    return j.select("doc_line_id", "origin_branch", "trans_num", "trans_date", "destination_branch",
                    "product_id", "product_name", "qty")


def stock_shortages(daily: DataFrame, on_hand: DataFrame) -> DataFrame:
    """Daily rows whose whole-unit stock at the shop is below the whole-unit
    quantity sold; both truncated toward zero. An exception report only."""
    j = daily.join(on_hand, ["product_id", "location_id"], "left") \
        .withColumn("on_hand", F.coalesce("on_hand", F.lit(0).cast("decimal(18,6)")))
    short = F.col("on_hand").cast("long") < F.col("qty").cast("long")
    return j.filter(short).select(
        "sales_date", "branch_id", "location_id", "customer_id", "customer_location_id", "outlet_name",
        "pos_product_id", "product_id", "price", "qty", F.col("tot_price").alias("gross"),
        "amt_point", "amt_voucher", F.col("on_hand").cast("decimal(18,6)"))


def _trunc(c):
    return c.cast("long").cast("decimal(20,0)")


STOP_T = "struct<before_q:decimal(38,6),before_cost:decimal(38,12),q:decimal(18,6),c:decimal(18,6)>"


def fifo_layers(layers: DataFrame, variant: str = "sales") -> DataFrame:
    """Cost layers with the running sums the FIFO rule needs and the layers
    that can be a first stop.

    For each layer: ``_Qb`` and ``_Cb``, the sums of quantity and of
    quantity times cost over earlier layers of its (product, location), and
    ``_U``, the threshold under which a demand stops at it (see
    ``fifo_unit_cost``). Only layers whose threshold exceeds every earlier
    one are returned.

    The running sums are computed in two levels so that a product and
    location holding a large share of all layers is still spread over many
    tasks: inside each chunk (a contiguous range of the key's layers in FIFO
    order, one range partition), then over the per-chunk totals of the key
    (a window over one row per chunk), added back by a join on (key, chunk).
    """
    q = F.coalesce(F.col("qty"), F.lit(0)).cast("decimal(18,6)")
    c = F.coalesce(F.col("hpp"), F.lit(0)).cast("decimal(18,6)")
    if variant == "transfer":
        q = _trunc(q).cast("decimal(18,6)")
    # Range partitions of (product, location, date, id) are contiguous runs
    # of each key's layers in FIFO order, sized by sampling; their index is
    # the chunk. A key with many layers (even at one timestamp) spans many.
    parts = int(layers.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    lay = (layers.select(*KEY, "stock_date", "layer_id", q.alias("_q"), c.alias("_c"))
           .repartitionByRange(parts, *KEY, "stock_date", "layer_id")
           .withColumn("_chunk", F.spark_partition_id()))
    # The ranges come from a sample and may fall otherwise when computed again,
    # so layers and chunks are written once and only read from here on.
    lay = cut_lineage(layers.sparkSession, lay, "fifo-chunks")
    m = F.col("_q").cast("long")
    step = F.when(m >= 0, F.lit(1)).otherwise(F.lit("0.000001").cast("decimal(7,6)"))
    wl = Window.partitionBy(*KEY, "_chunk").orderBy("stock_date", "layer_id")
    before_l = wl.rowsBetween(Window.unboundedPreceding, -1)
    lay = (lay.withColumn("_lq", F.coalesce(F.sum("_q").over(before_l), F.lit(0)).cast("decimal(38,6)"))
           .withColumn("_lc", F.coalesce(F.sum(F.col("_q") * F.col("_c")).over(before_l), F.lit(0))
                       .cast("decimal(38,12)"))
           .withColumn("_lu", (F.col("_lq") + m + step).cast("decimal(38,6)")))
    lay = lay.withColumn("_lprev", F.max("_lu").over(before_l))
    chunks = lay.groupBy(*KEY, "_chunk").agg(
        F.sum("_q").cast("decimal(38,6)").alias("_cq"),
        F.sum(F.col("_q") * F.col("_c")).cast("decimal(38,12)").alias("_cc"),
        F.max("_lu").alias("_cu"))
    before_c = Window.partitionBy(*KEY).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    chunks = (chunks.withColumn("_qoff", F.coalesce(F.sum("_cq").over(before_c), F.lit(0)).cast("decimal(38,6)"))
              .withColumn("_coff", F.coalesce(F.sum("_cc").over(before_c), F.lit(0)).cast("decimal(38,12)")))
    chunks = chunks.withColumn("_ctop", F.col("_qoff") + F.col("_cu"))
    chunks = chunks.withColumn("_uprev", F.max("_ctop").over(before_c)).select(
        *KEY, "_chunk", "_qoff", "_coff", "_uprev")
    j = lay.join(chunks, [*KEY, "_chunk"])
    u = (F.col("_qoff") + F.col("_lu")).cast("decimal(38,6)")
    prev = F.greatest(F.col("_uprev"), F.col("_qoff") + F.col("_lprev"))
    return (j.select(*KEY, "_chunk", "stock_date", "layer_id", "_q", "_c", u.alias("_U"), prev.alias("_prevU"),
                     (F.col("_qoff") + F.col("_lq")).cast("decimal(38,6)").alias("_Qb"),
                     (F.col("_coff") + F.col("_lc")).cast("decimal(38,12)").alias("_Cb"))
            .filter(F.col("_prevU").isNull() | (F.col("_U") > F.col("_prevU")))
            .drop("_prevU"))


def _nearest_above(rows: DataFrame, part: list[str], payload: str, out: str) -> DataFrame:
    """For rows of ``_kind`` 1, the ``payload`` of the row of ``_kind`` 0 in
    the same ``part`` with the least ``_v`` strictly above its own."""
    w = (Window.partitionBy(*part).orderBy(F.col("_v").desc(), F.col("_kind").desc())
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return rows.withColumn(out, F.last(payload, ignorenulls=True).over(w)).filter(F.col("_kind") == 1)


def fifo_unit_cost(demands: DataFrame, layers: DataFrame, variant: str = "sales",
                   qty_col: str = "qty", fallback: float = config.FALLBACK_UNIT_COST) -> DataFrame:
    """FIFO unit cost of each demand: the average cost of the oldest cost
    layers of its (product_id, location_id) that cover its quantity.

    Layers are ordered by stock_date then layer_id; NULL qty or hpp count 0.
    For demand n, layer i with quantity q and cost c, and Q, C the sums of q
    and q*c over earlier layers, the stop layer is the first with
    trunc(q) >= trunc(n - Q). Cost is ``fallback`` without one; c when Q = 0
    and q >= n; else (C + (n - Q) * c) / n for n > 0, else ``fallback``.
    The ``transfer`` variant truncates n and every q first. Layers are not
    depleted between demands.

    Each layer's stop test is a threshold on n: layer i stops n exactly
    when n < U_i, with U_i = Q + trunc(q) + 1 for trunc(q) >= 0 and
    Q + trunc(q) + 0.000001 otherwise (quantities have 6 decimals). Only
    layers whose U_i exceeds every earlier U can be a first stop, and those
    thresholds rise strictly, so the stop layer of n is the kept layer with
    the least U_i > n. It is found without pairing demands with layers:
    distinct (key, n) values and kept layers are sorted together and each
    demand takes the nearest larger threshold with a running
    ``last(ignorenulls)``; first among per-chunk maxima (which also rise),
    then among the layers of the chosen chunk, so no single task has to
    sort every layer of a busy product and location. Costs are joined back to
    the demand rows on (key, n).

    The kept layers are written once to the shared folder and both search
    levels read them.

    Returns ``demands`` with a ``unit_cost`` double column.
    """
    if variant not in ("sales", "transfer"):
        raise ValueError(f"unknown variant {variant!r}")
    kept = cut_lineage(demands.sparkSession, fifo_layers(layers, variant), "fifo-layers")
    n = F.col(qty_col).cast("decimal(18,6)")
    if variant == "transfer":
        n = _trunc(n).cast("decimal(18,6)")
    dem = demands.withColumn("_n", n)
    wanted = dem.select(*KEY, "_n").distinct()

    # Level 1: the chunk whose kept layers first rise above n. Kept
    # thresholds rise with layer order, so so do the chunks' maxima.
    chunk_tops = kept.groupBy(*KEY, "_chunk").agg(F.max("_U").alias("_v"))
    level1 = (chunk_tops.select(*KEY, "_v", F.lit(0).alias("_kind"), "_chunk")
              .unionByName(wanted.select(*KEY, F.col("_n").cast("decimal(38,6)").alias("_v"),
                                         F.lit(1).alias("_kind"), F.lit(None).cast("int").alias("_chunk"))))
    located = _nearest_above(level1, KEY, "_chunk", "_found").select(
        *KEY, F.col("_v").cast("decimal(18,6)").alias("_n"), F.col("_found").alias("_chunk"))

    # Level 2: inside that chunk, the first kept layer above n.
    stops = kept.select(*KEY, "_chunk", F.col("_U").alias("_v"), F.lit(0).alias("_kind"),
                        F.struct(F.col("_Qb").alias("before_q"), F.col("_Cb").alias("before_cost"),
                                 F.col("_q").alias("q"), F.col("_c").alias("c")).alias("_stop"))
    asks = located.filter(F.col("_chunk").isNotNull()).select(
        *KEY, "_chunk", F.col("_n").cast("decimal(38,6)").alias("_v"), F.lit(1).alias("_kind"),
        F.lit(None).cast(STOP_T).alias("_stop"))
    found = _nearest_above(stops.unionByName(asks), [*KEY, "_chunk"], "_stop", "_s").select(
        *KEY, F.col("_v").cast("decimal(18,6)").alias("_n"), "_s")

    s = F.col("_s")
    nn = F.col("_n")
    cost = (F.when(s.isNull(), F.lit(fallback))
            .when((s["before_q"] == 0) & (s["q"] >= nn), s["c"].cast("double"))
            .when(nn > 0, (s["before_cost"].cast("double") + (nn - s["before_q"]).cast("double")
                           * s["c"].cast("double")) / nn.cast("double"))
            .otherwise(F.lit(fallback)))
    costs = found.select(*KEY, "_n", cost.alias("unit_cost"))
    return (dem.join(costs, [*KEY, "_n"], "left")
            .withColumn("unit_cost", F.coalesce("unit_cost", F.lit(fallback)))
            .drop("_n"))
