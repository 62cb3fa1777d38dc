"""Promotion sheets: header parsing and POS promotion payloads."""

from __future__ import annotations

import calendar
import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storeflow import config
from storeflow.functions.text import hhmm_minutes, name_key, sheet_number
from storeflow.sources.workbooks import field

RANGE_T = "array<struct<start:string,end:string>>"


def _iso_to_us(part: Column) -> Column:
    """``yyyy-MM-dd`` text to ``MM/dd/yyyy``; NULL when it does not parse."""
    d = F.when(part.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"),
               F.try_to_timestamp(part, F.lit("yyyy-MM-dd")).cast("date"))
    return F.date_format(d, "MM/dd/yyyy")


def promo_header_parse(headers: DataFrame) -> DataFrame:
    """Parse B1-B7 of each promotion form.

    Dates: B3 split on ',' and trimmed, start the first part, end the second
    or the start, rewritten as MM/dd/yyyy (a part that does not parse marks
    the file bad). Outlets: B4 with ', ' -> ',' and double blanks -> one,
    split on ','. Weekdays: B6 lower-cased names mapped Monday..Sunday (an
    unknown name marks the file bad). Ranges: B7 parts of exactly two
    '-'-separated pieces become {start, end}; others are dropped.
    """
    b = {i: field(i, "header") for i in range(1, 8)}
    parts = F.transform(F.split(b[3], ","), lambda p: F.trim(p))
    start_txt = F.element_at(parts, 1)
    end_txt = F.coalesce(F.try_element_at(parts, F.lit(2)), start_txt)
    start = F.when(b[3].isNotNull(), _iso_to_us(start_txt))
    end = F.when(b[3].isNotNull(), _iso_to_us(end_txt))
    bad_date = b[3].isNotNull() & (start.isNull() | end.isNull())
    outlets = F.when(b[4].isNull(), F.array().cast("array<string>")).otherwise(
        F.split(F.replace(F.replace(b[4], F.lit(", "), F.lit(",")), F.lit("  "), F.lit(" ")), ","))
    names_id = F.array(*[F.lit(x) for x in config.WEEKDAYS_ID])
    names_en = F.array(*[F.lit(x) for x in config.WEEKDAYS_EN])
    raw_days = F.transform(F.split(F.lower(b[6]), ","), lambda d: F.trim(d))
    idx = F.transform(raw_days, lambda d: F.array_position(names_id, d))
    weekdays = F.when(b[6].isNull(), F.array().cast("array<string>")).otherwise(
        F.transform(F.filter(idx, lambda i: i > 0), lambda i: F.element_at(names_en, i.cast("int"))))
    bad_day = b[6].isNotNull() & F.exists(idx, lambda i: i == 0)
    pieces = F.transform(F.split(b[7], ","), lambda p: F.split(F.trim(p), "-"))
    ranges = F.when(b[7].isNull(), F.array().cast(RANGE_T)).otherwise(
        F.transform(F.filter(pieces, lambda x: F.size(x) == 2),
                    lambda x: F.struct(F.trim(x[0]).alias("start"), F.trim(x[1]).alias("end"))))
    return headers.select(
        "file_path", F.coalesce(b[1], F.lit("")).alias("name"), F.coalesce(b[2], F.lit("")).alias("description"),
        start.alias("start_date"), end.alias("end_date"), outlets.alias("outlets"),
        F.coalesce(b[5], F.lit("")).alias("trigger_sku"), weekdays.alias("weekdays"),
        ranges.cast(RANGE_T).alias("ranges"), (bad_date | bad_day).alias("bad"))


def priority_of(run_date: _dt.date) -> int:
    """Days in the run date's month plus 1 minus its day."""
    return calendar.monthrange(run_date.year, run_date.month)[1] + 1 - run_date.day


def promotion_rows(lines: DataFrame, parsed: DataFrame) -> DataFrame:
    """The lines with a SKU of good forms, beside their form's header. Each makes one promotion."""
    return lines.select("file_path", "sheet_row", field(1).alias("sku"), field(2).alias("item_name"),
                        sheet_number(field(3), "double").alias("qty"),
                        sheet_number(field(4), "double").alias("price")) \
        .filter(F.col("sku").isNotNull()).join(parsed.filter(~F.col("bad")), "file_path")


def promotion_results(rows: DataFrame, staged: DataFrame) -> DataFrame:
    """What each promotion (``promotion_rows``) sold, beside the equally long period before it.

    A line counts for a promotion of its SKU in one of the outlets (any, if none
    is named), if its order also holds the trigger SKU, where there is one.
    Time ranges and weekdays only matter where the form has a range; a range
    that isn't written hh:mm-hh:mm covers nothing. Promotions meet lines by SKU
    and month, so a SKU promoted over and over doesn't meet all of its sales.
    """
    day = lambda c: F.to_date(c, "MM/dd/yyyy")
    length = F.date_diff("to", "from") + 1
    promos = rows.select("file_path", "sheet_row", name_key("sku").alias("sku"), F.transform("outlets", name_key).alias("outlets"),
                         F.when(F.col("trigger_sku") != "", name_key("trigger_sku")).alias("trigger"), "weekdays", "ranges",
                         day("start_date").alias("from"), day("end_date").alias("to"))
    months = F.sequence(F.trunc(F.date_sub("from", length), "month"), F.trunc("to", "month"), F.expr("INTERVAL 1 MONTH"))
    wanted = promos.filter(F.col("from") <= F.col("to")).withColumn("before", F.date_sub("from", length)).withColumn("month", F.explode(months))

    sold = staged.select("order_id", name_key("sku").alias("sku"), name_key("outlet_name").alias("outlet"), "quantity", "subtotal_detail",
                         F.to_date("order_date").alias("day"), (F.hour("order_date") * 60 + F.minute("order_date")).alias("minute"))
    weekday = F.element_at(F.array(*[F.lit(d) for d in config.WEEKDAYS_EN]), F.weekday("day") + 1)
    in_range = F.exists("ranges", lambda r: F.coalesce(F.col("minute").between(hhmm_minutes(r["start"]), hhmm_minutes(r["end"])), F.lit(False)))
    covered = sold.withColumn("month", F.trunc("day", "month")).join(wanted, ["sku", "month"]).filter(
        F.col("day").between(F.col("before"), F.col("to"))
        & ((F.size("outlets") == 0) | F.array_contains("outlets", F.col("outlet")))
        & ((F.size("ranges") == 0) | (in_range & ((F.size("weekdays") == 0) | F.array_contains("weekdays", weekday)))))
    triggers = wanted.select(F.col("trigger").alias("sku")).distinct()
    holding = sold.join(triggers, "sku", "left_semi").select("order_id", F.col("sku").alias("trigger")).distinct()
    counted = covered.filter("trigger is null").unionByName(covered.join(holding, ["order_id", "trigger"], "left_semi"))

    during = F.col("day") >= F.col("from")
    sums = {"qty": (during, "quantity"), "revenue": (during, "subtotal_detail"),
            "qty_before": (~during, "quantity"), "revenue_before": (~during, "subtotal_detail")}
    results = counted.groupBy("file_path", "sheet_row").agg(*[F.sum(F.when(when, F.col(c))).alias(n) for n, (when, c) in sums.items()])
    return promos.select("file_path", "sheet_row").join(results, ["file_path", "sheet_row"], "left").select(
        "file_path", "sheet_row", *[F.coalesce(n, F.lit(0)).cast("decimal(28,6)").alias(n) for n in sums])


def promo_rules(lines: DataFrame, parsed: DataFrame, run_date: _dt.date = config.PROMO_RUN_DATE,
                prefix: str | None = None) -> DataFrame:
    """One POS promotion per line with a SKU of a good form: a special price
    ('product') without a trigger SKU, else 'buy_get' with the line as the
    reward. The flash-sale weekdays and time ranges are attached only when
    at least one range parsed."""
    head = prefix if prefix else run_date.strftime("%m%d")
    rows = promotion_rows(lines, parsed)
    common = [
        F.concat(F.lit(head + "-"), F.col("sku")).alias("promotion_title"),
        F.concat(F.col("name"), F.lit(" "), F.col("description")).alias("description"),
        F.lit("product").alias("condition"),
        F.array(F.lit("pos")).alias("visibility"),
        F.col("outlets").alias("outlet_visibility"),
        F.col("start_date").alias("start_date"), F.col("end_date").alias("end_date"),
        F.lit(priority_of(run_date)).alias("priority"), F.lit("true").alias("allow_multiply"),
        F.col("price").alias("amount"),
    ]
    plain = [F.lit("product").alias("promotion_type"), F.col("sku").alias("item"),
             F.lit("specific_amount").alias("discount_type"), F.col("qty").alias("quantity")]
    bundle = [F.lit("buy_get").alias("promotion_type"), F.col("trigger_sku").alias("item"),
              F.lit(1).alias("quantity"), F.lit("specific_amount").alias("reward_type"),
              F.lit("product").alias("reward_source"), F.lit(1).alias("reward_quantity"),
              F.col("sku").alias("reward_sku"), F.col("sku").alias("reward_item"), F.lit(1).alias("minimum_order")]
    flash = [F.col("weekdays").alias("valid_weekdays"), F.col("ranges").alias("range_time")]
    opts = {"ignoreNullFields": "false"}

    def js(cols):
        return F.to_json(F.struct(*cols), opts)

    has_trigger = F.col("trigger_sku") != ""
    has_flash = F.size("ranges") > 0
    payload = (F.when(~has_trigger & ~has_flash, js(common + plain))
               .when(~has_trigger & has_flash, js(common + plain + flash))
               .when(has_trigger & ~has_flash, js(common + bundle))
               .otherwise(js(common + bundle + flash)))
    return rows.select("file_path", "sheet_row", F.concat(F.lit(head + "-"), F.col("sku")).alias("promotion_title"),
                       payload.alias("payload"))


def promotion_requests(payloads: DataFrame, size: int = config.PROMOTIONS_PER_REQUEST) -> DataFrame:
    """Cut each file's payloads, in sheet-row order, into JSON-array request
    bodies of at most ``size`` items (request_no from 0)."""
    w = Window.partitionBy("file_path").orderBy("sheet_row")
    numbered = payloads.withColumn("request_no", F.floor((F.row_number().over(w) - 1) / size).cast("int"))
    g = numbered.groupBy("file_path", "request_no").agg(
        F.sort_array(F.collect_list(F.struct("sheet_row", "payload"))).alias("_p"))
    items = F.transform("_p", lambda x: x["payload"])
    return g.select("file_path", "request_no", F.size(items).cast("int").alias("item_count"),
                    F.concat(F.lit("["), F.array_join(items, ","), F.lit("]")).alias("body"))
