"""Units given and units taken, matched in order."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storeflow.operators.inventory import running_totals
from storeflow.sources.sinks import cut_lineage


def matched_units(amounts: DataFrame, keys: list[str]) -> DataFrame:
    """Which giver supplies which taker when the first unit taken is the first one given.

    ``amounts`` has the ``keys``, ``taker`` (true: takes, false: gives), ``place``
    (its position among the givers or takers of the key), ``qty`` above 0 and
    ``item``, a struct to know it by. Returns ``giver`` and ``taker`` (their
    items) with the ``qty`` that passes between them. What nobody takes has a
    null taker, what nobody gives a null giver.

    Givers and takers are laid along one line per key, each from the sum of
    those before it. Every start on that line ends the stretch before it, so the
    result has about as many rows as there are givers and takers. The line of a
    busy key is cut into ranges for several tasks; each range learns from one
    row per earlier range who gave and took last.
    """
    spark = amounts.sparkSession
    placed = running_totals(amounts, [*keys, "taker"], ["place"], "qty", "start").select(*keys, "taker", "start", "item")
    ends = amounts.groupBy(*keys, "taker").agg(F.sum("qty").cast("decimal(38,6)").alias("start"))
    points = placed.unionByName(ends, allowMissingColumns=True)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # The ranges come from a sample, so they are written once and only read from here on.
    dealt = cut_lineage(spark, points.repartitionByRange(parts, *keys, "start").withColumn("_range", F.spark_partition_id()), "stretches")

    # Wrapped, so that an end (no item) still replaces the item before it.
    wrapped = {"_giver": F.when(~F.col("taker"), F.struct("item")), "_taker": F.when(F.col("taker"), F.struct("item"))}
    ranges = dealt.groupBy(*keys, "_range").agg(
        F.min("start").alias("_first"), *[F.max_by(F.struct("item"), F.when(c.isNotNull(), F.col("start"))).alias(n) for n, c in wrapped.items()])
    along = Window.partitionBy(*keys).orderBy("_range")
    before = ranges.select(*keys, "_range", F.lead("_first").over(along).alias("_later"), *[
        F.last(n, ignorenulls=True).over(along.rowsBetween(Window.unboundedPreceding, -1)).alias(f"{n}_before") for n in wrapped])
    within = Window.partitionBy(*keys, "_range").orderBy("start", "taker")
    found = dealt.select(*keys, "_range", "start", F.lead("start").over(within).alias("_next"), *[
        F.last(c, ignorenulls=True).over(within.rowsBetween(Window.unboundedPreceding, 0)).alias(n) for n, c in wrapped.items()])
    return found.join(before, [*keys, "_range"]).select(
        *keys, *[F.coalesce(n, f"{n}_before")["item"].alias(n[1:]) for n in wrapped],
        (F.coalesce("_next", "_later") - F.col("start")).cast("decimal(28,6)").alias("qty")) \
        .filter((F.col("qty") > 0) & (F.col("giver").isNotNull() | F.col("taker").isNotNull()))


def issue_costs(stock_card: DataFrame, fallback: float) -> DataFrame:
    """What each issue from stock cost when every received unit is used once, oldest first.

    A movement that takes more than it brings is an issue, one that brings more
    a receipt. Receipts without a cost count 0. An issue that receipts don't
    cover whole costs ``fallback`` per unit.
    """
    size = F.col("in_qty") - F.col("out_qty")
    amounts = stock_card.filter(size != 0).select(
        "product_id", "location_id", (size < 0).alias("taker"), F.struct("trans_date", "card_id").alias("place"),
        F.abs(size).cast("decimal(28,6)").alias("qty"), F.struct("card_id", "trans_type", "hpp").alias("item"))
    given = F.col("giver").isNotNull()
    value = F.col("qty").cast("decimal(18,6)") * F.coalesce("giver.hpp", F.lit(0).cast("decimal(18,6)"))
    sums = matched_units(amounts, ["product_id", "location_id"]).filter("taker is not null") \
        .groupBy("taker.card_id", "product_id", "location_id", "taker.trans_type").agg(
            F.sum("qty").cast("decimal(28,6)").alias("qty"),
            F.coalesce(F.sum(F.when(given, F.col("qty"))), F.lit(0)).cast("decimal(28,6)").alias("covered"),
            F.sum(F.when(given, value)).alias("value"))
    unit = F.lit(str(fallback)).cast("decimal(9,4)")
    return sums.select("card_id", "product_id", "location_id", "trans_type", "qty", "covered", F.when(
        F.col("covered") == F.col("qty"), F.round("value", 6)).otherwise(F.round(unit * F.col("qty"), 6)).cast("decimal(38,6)").alias("cost"))


def shop_replenishment(stock_card: DataFrame, locations: DataFrame, brand: str, as_of, days: int) -> DataFrame:
    """How much of each product which back room sends to which shop.

    A shop needs what it sold in the last ``days`` days up to ``as_of`` beyond
    its stock, in whole units. Back rooms give what they have, whole units
    only, in order of their ids. The shop with the largest need comes first.
    """
    day = F.lit(str(as_of)).cast("date")
    places = locations.filter(F.upper("branch_name").contains(brand.upper()) & F.col("location_code").isin("001", "002")) \
        .select("location_id", (F.col("location_code") == "001").alias("taker"))
    sold = F.when((F.col("trans_type") == "SALE") & (F.col("trans_date") >= F.date_sub(day, days - 1).cast("timestamp_ntz")), F.col("out_qty"))
    stock = stock_card.filter(F.col("trans_date") < F.date_add(day, 1).cast("timestamp_ntz")).groupBy("product_id", "location_id").agg(
        F.greatest(F.sum("in_qty") - F.sum("out_qty"), F.lit(0)).alias("on_hand"), F.coalesce(F.sum(sold), F.lit(0)).alias("sold"))
    units = F.when(F.col("taker"), F.ceil(F.col("sold") - F.col("on_hand"))).otherwise(F.floor("on_hand")).cast("long")
    amounts = stock.join(places, "location_id").withColumn("units", units).filter("units > 0").select(
        "product_id", "taker", F.struct(F.when(F.col("taker"), -F.col("units")).otherwise(0).alias("rank"), "location_id").alias("place"),
        F.col("units").cast("decimal(28,6)").alias("qty"), F.struct("location_id").alias("item"))
    return matched_units(amounts, ["product_id"]).filter("giver is not null and taker is not null").select(
        "product_id", F.col("giver.location_id").alias("from_location_id"), F.col("taker.location_id").alias("to_location_id"),
        F.col("qty").cast("long").alias("qty"))
