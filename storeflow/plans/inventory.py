"""Stock jobs: ledger scan, on-hand, product display, stock report, open transfers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeflow import config
from storeflow.operators import documents, matching
from storeflow.operators import inventory as inv
from storeflow.sources import sinks
from storeflow.sources.tables import Tables, erp_table_scan as _scan

LEDGER_COLUMNS = ["card_id", "product_id", "location_id", "trans_date", "in_qty", "out_qty", "hpp"]


def erp_table_scan(spark: SparkSession, tables_dir: str, from_date=config.DEFAULT_START_DATE,
                   to_date=config.DEFAULT_END_DATE, locations: Sequence[int] | None = None) -> DataFrame:
    """Ledger movements for a date range and a set of locations, reading only
    the needed columns (pushed down to the Parquet scan)."""
    card = Tables(spark, tables_dir).stock_card
    return _scan(card, LEDGER_COLUMNS, "trans_date", from_date, to_date, "location_id", locations)


def stock_on_hand(spark: SparkSession, tables_dir: str, balances_dir: str | None = None) -> DataFrame:
    """Quantity on hand per product and location over the whole ledger. With
    the folder of ``stock_closing`` only movements after the last closing are read."""
    balances = None if balances_dir is None else _last_closing(spark, balances_dir)
    return inv.stock_on_hand(Tables(spark, tables_dir).stock_card, balances)


def _last_closing(spark: SparkSession, balances_dir: str, before: str | None = None) -> DataFrame | None:
    """The balances of the latest committed closing, or of the latest before a run."""
    runs = sinks.committed_runs(spark, balances_dir)
    last = (runs if before is None else runs.filter(F.col("run_id") < before)).agg(F.max("run_id")).first()[0]
    return None if last is None else sinks.read_committed(spark, balances_dir, "balances").filter(F.col("run_id") == last).drop("run_id")


def stock_closing(spark: SparkSession, tables_dir: str, months: Sequence[str] = ("2024-01-31", "2024-02-29", "2024-03-31"),
                  balances_dir: str | None = None) -> DataFrame:
    """Close the stock ledger at the given month ends, oldest first.

    Each closing is committed as a run named by its date and adds the movements
    since the one before it, so a month is summed once. Returns the stock on
    hand of every product and location at each of these month ends.
    """
    balances_dir = balances_dir or f"{sinks.output_root(spark)}/stock-closings-{sinks.new_run_id()}"
    card = Tables(spark, tables_dir).stock_card
    for month in months:
        closed = inv.closing_balances(card, month, _last_closing(spark, balances_dir, month))
        sinks.document_sink(spark, {"balances": closed}, balances_dir, month)
    kept = sinks.read_committed(spark, balances_dir, "balances", closed.schema).filter(F.col("run_id").isin(list(months)))
    return kept.select("closed_on", "product_id", "location_id",
                       F.coalesce(F.col("in_qty") - F.col("out_qty"), F.lit(0)).cast("decimal(28,6)").alias("on_hand"))


@sinks.stage_tables()
def stock_ageing(spark: SparkSession, tables_dir: str, as_of=config.DEFAULT_END_DATE, output_dir: str | None = None) -> DataFrame:
    """The receipts that the stock on hand comes from, with their age; written as a named table and a CSV with header."""
    return sinks.reported(spark, inv.stock_ageing(Tables(spark, tables_dir).stock_card, as_of), "stock_ageing", output_dir)


def gross_profit(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Monthly gross profit per branch and product group; written as a named table and a CSV with header."""
    t = Tables(spark, tables_dir)
    display = inv.product_display(t.product_master, t.category_master)
    return sinks.reported(spark, documents.gross_profit(t.erp_docs, display), "gross_profit", output_dir)


@sinks.stage_tables()
def issue_costs(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """What every issue from stock cost when each received unit is used only once."""
    return sinks.written(spark, matching.issue_costs(Tables(spark, tables_dir).stock_card, config.FALLBACK_UNIT_COST), "issue_costs", output_dir)


@sinks.stage_tables()
def shop_replenishment(spark: SparkSession, tables_dir: str, brand: str = config.DEFAULT_BRAND, as_of=config.DEFAULT_END_DATE,
                       days: int = 28, output_dir: str | None = None) -> DataFrame:
    """The restocking plan from back rooms to shops; written as a named table and a CSV with header."""
    t = Tables(spark, tables_dir)
    return sinks.reported(spark, matching.shop_replenishment(t.stock_card, t.stock_locations, brand, as_of, days), "shop_replenishment", output_dir)


def stock_movements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly in and out quantities and values per product, location and
    movement type, over the whole movement ledger."""
    return inv.stock_movements(Tables(spark, tables_dir).stock_card)


def product_display(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products with type, group and display names."""
    t = Tables(spark, tables_dir)
    return inv.product_display(t.product_master, t.category_master)


def stock_valuation_of(spark: SparkSession, tables_dir: str, brand: str = config.DEFAULT_BRAND) -> DataFrame:
    t = Tables(spark, tables_dir)
    display = inv.product_display(t.product_master, t.category_master)
    return inv.stock_valuation(t.stock_card, display, t.stock_locations, brand)


def stock_valuation(spark: SparkSession, tables_dir: str, brand: str = config.DEFAULT_BRAND,
                    output_dir: str | None = None, write_report: bool = True) -> DataFrame:
    """The stock report; written as a named table and a CSV with header."""
    out = stock_valuation_of(spark, tables_dir, brand)
    if not write_report:
        return out
    return sinks.reported(spark, out, "stock_valuation", output_dir)


def pending_transfers(spark: SparkSession, tables_dir: str, brand: str = config.DEFAULT_BRAND,
                      output_dir: str | None = None, write_report: bool = True) -> DataFrame:
    """Open transfers not yet picked up; written as a table and a CSV."""
    t = Tables(spark, tables_dir)
    out = inv.pending_transfers(t.erp_docs, t.stock_locations, t.product_master, brand)
    if not write_report:
        return out
    return sinks.reported(spark, out, "pending_transfers", output_dir)


def report_sink(spark: SparkSession, tables_dir: str, brand: str = config.DEFAULT_BRAND,
                output_dir: str | None = None) -> DataFrame:
    """Write the stock report as a detail (per SKU and location) and a
    summary (per branch) in Parquet and CSV, and return the summary as read
    back from the written files."""
    detail = stock_valuation_of(spark, tables_dir, brand)
    summary = detail.groupBy("branch_name").agg(
        F.count(F.lit(1)).alias("sku_rows"), F.sum("qty").cast("decimal(28,6)").alias("qty"),
        F.sum("value").cast("decimal(38,6)").alias("value"))
    path = f"{sinks.output_root(spark, output_dir)}/reports/stock_report_{sinks.new_run_id()}"
    written = sinks.report_sink(spark, {"detail": detail, "summary": summary}, path, fmt="both")
    return spark.read.parquet(written["summary"])
