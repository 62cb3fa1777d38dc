"""Order ingest jobs: landed POS pages to staged order lines."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storeflow.operators import orders as ops
from storeflow.operators.numbering import sequential_ids, with_places
from storeflow.sources import landing, sinks
from storeflow.sources.tables import Tables

INGEST_COLUMNS = ops.HEADER_COLUMNS + ops.LINE_COLUMNS + ["amount_point", "amount_voucher"]


def _orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return landing.order_pages_scan(Tables(spark, tables_dir).pos_landing)


def order_pages_scan(spark: SparkSession, tables_dir: str, output_dir: str | None = None,
                     write_rejects: bool = True) -> DataFrame:
    """One row per landed order; bodies that do not parse are written to
    the page rejects with their landing id and reason."""
    t = Tables(spark, tables_dir)
    if write_rejects:
        rejects = landing.page_rejects(landing.parse_order_pages(t.pos_landing))
        sinks.write_table(rejects, f"{sinks.output_root(spark, output_dir)}/rejects/order_pages-{sinks.new_run_id()}")
    o = F.col("order")
    d = o["order_details"]
    return landing.order_pages_scan(t.pos_landing).select(
        "landing_id", F.col("order_pos").cast("int"), "has_next_item", o["order_id"].alias("order_id"),
        o["order_date"].alias("order_date"), o["modified_at"].alias("modified_at"),
        o["outlet_name"].alias("outlet_name"),
        F.when(d.isNotNull(), F.size(d)).cast("int").alias("line_count"))


def orders_in_window(spark: SparkSession, tables_dir: str, start="2024-01-15 00:00:00",
                     end="2024-01-16 00:00:00") -> DataFrame:
    """Landed orders modified inside a local-time window (whole day default)."""
    return ops.orders_in_window(_orders(spark, tables_dir), start, end).select(
        "landing_id", F.col("order_pos").cast("int"), F.col("order.order_id").alias("order_id"),
        F.col("order.modified_at").alias("modified_at"))


def order_header_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 24 cleaned header fields of every landed order."""
    return ops.order_header_clean(_orders(spark, tables_dir)).withColumn(
        "order_pos", F.col("order_pos").cast("int"))


def order_lines_flatten(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per landed order line with the header keys."""
    lines = ops.order_lines_flatten(_orders(spark, tables_dir))
    o = F.col("order")
    return lines.select("landing_id", F.col("order_pos").cast("int"), "line_pos",
                        o["order_id"].alias("order_id"), *ops.LINE_COLUMNS,
                        o["total_order_amount"].cast("decimal(18,6)").alias("total_order_amount_header"),
                        o["subtotal"].cast("decimal(18,6)").alias("subtotal_header"))


def order_tender_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Point and voucher payments and eligible line count per landed order."""
    return ops.order_tender_totals(_orders(spark, tables_dir)).withColumn(
        "order_pos", F.col("order_pos").cast("int"))


def tender_proration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Point and voucher shares of every landed order line."""
    lines = ops.tender_proration(ops.order_lines_flatten(_orders(spark, tables_dir)))
    return lines.select("landing_id", F.col("order_pos").cast("int"), "line_pos", "order_detail_id",
                        "amount_point", "amount_voucher")


def new_orders(spark: SparkSession, tables_dir: str, on_loaded_day: str = "skip") -> DataFrame:
    """Landed order ids not yet in the staging table.

    ``on_loaded_day='fail'`` refuses the run when a landed order's day
    already has staged rows, reporting those days and their distinct staged
    order counts; the default skips already staged orders one by one.
    """
    orders, staged = _orders(spark, tables_dir), Tables(spark, tables_dir).staged_lines
    if on_loaded_day == "fail":
        found = ops.loaded_day_conflicts(orders, staged).agg(
            F.count(F.lit(1)).alias("days"), F.min("order_day").alias("first"), F.max("order_day").alias("last"),
            F.sum("staged_orders").alias("orders")).first()
        if found.days:
            raise ValueError(f"days already loaded: {found.days} days from {found.first} to {found.last} "
                             f"hold {found.orders} staged orders")
    elif on_loaded_day != "skip":
        raise ValueError(f"unknown on_loaded_day {on_loaded_day!r}")
    return ops.new_orders(orders, staged)


def api_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Success or failure per item of landed push responses."""
    return landing.api_results(Tables(spark, tables_dir).pos_landing)


def as_staged(stored: DataFrame, current_max: Column) -> DataFrame:
    """Ingested rows as the staging table holds them, with ids above ``current_max``."""
    never = F.lit(None)
    return sequential_ids(stored, current_max).select(
        "id", *INGEST_COLUMNS, never.cast("boolean").alias("is_sync"),
        F.current_timestamp().cast("timestamp_ntz").alias("created_at"), never.cast("timestamp_ntz").alias("updated_at"))


def _unread_landings(spark: SparkSession, landings: DataFrame, staging_dir: str, run_id: str, start, end) -> DataFrame:
    """Landings that no earlier committed run read for this window or a wider one.

    Their ids are found without reading a body. Only the range of ids that they
    span is then scanned, which skips the row groups of older landings.
    """
    earlier = sinks.earlier_rows(spark, staging_dir, "read_landings", run_id)
    if earlier is None:
        return landings

    def reaches(bound: str, wanted, holds) -> Column:
        """Whether an earlier run's window goes as far as the wanted time."""
        return F.col(bound).isNull() if wanted is None else F.col(bound).isNull() | holds(F.col(bound), F.lit(str(wanted)).cast("timestamp_ntz"))

    read = earlier.filter(reaches("window_start", start, Column.__le__) & reaches("window_end", end, Column.__ge__))
    new = sinks.cut_lineage(spark, landings.select("landing_id").join(read, "landing_id", "left_anti"), "unread-landings", staging_dir)
    lowest, highest = new.agg(F.min("landing_id"), F.max("landing_id")).first()
    return landings.filter(F.col("landing_id").between(lowest, highest)).join(new, "landing_id", "left_semi")


@sinks.stage_tables()
def order_ingest(spark: SparkSession, tables_dir: str, start=None, end=None,
                 staging_dir: str | None = None, output_dir: str | None = None,
                 run_id: str | None = None) -> DataFrame:
    """Stage each landed order once.

    Parses the order landings, quarantines bodies that do not parse and
    non-200 responses, skips orders already staged (in ``staged_lines`` or in
    earlier runs under ``staging_dir``), keeps the first landed version of
    each order, flattens it to lines with prorated payments and appends them
    to ``staging_dir`` as one run: a partition per run id plus a commit
    marker, with ``created_at`` the run time, ``is_sync`` NULL and ids above
    the current maximum.

    Each run also notes the landings it read and for which window. A later run
    into the same ``staging_dir`` parses only landings that are new, or that
    were read for a narrower window, so a rerun appends nothing.
    Returns the staged rows of this run as read back from the staging table.
    """
    t = Tables(spark, tables_dir)
    root = sinks.output_root(spark, output_dir)
    staging_dir = staging_dir or f"{root}/staging-{sinks.new_run_id()}"
    run_id = run_id or sinks.new_run_id()
    base = t.staged_lines.select("id", "order_id")
    earlier = sinks.earlier_rows(spark, staging_dir, "staged_lines", run_id)
    if earlier is not None:
        base = base.unionByName(earlier.select("id", "order_id"))
    landings = _unread_landings(spark, t.pos_landing.filter(F.col("endpoint") == "orders"), staging_dir, run_id, start, end)
    # Each body is parsed once: the parsed pages feed both the quarantine
    # and the orders, and are kept (memory, then disk) until both are done.
    pages = landing.parse_order_pages(landings).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        quarantine = sinks.cut_lineage(spark, landing.page_rejects(pages), f"quarantine-{run_id}", output_dir)
        read = sinks.cut_lineage(spark, pages.select(
            "landing_id", *[F.lit(None if x is None else str(x)).cast("timestamp_ntz").alias(c)
                            for x, c in ((start, "window_start"), (end, "window_end"))]), f"read-{run_id}", output_dir)
        rows = ops.staged_rows(landing.orders_of_pages(pages), base, start, end)
        stored = sinks.cut_lineage(spark, with_places(rows), f"ingest-{run_id}", output_dir)
    finally:
        pages.unpersist()
    staged = as_staged(stored, base.agg(F.max("id")).scalar())
    sinks.document_sink(spark, {"staged_lines": staged, "quarantine": quarantine, "read_landings": read}, staging_dir, run_id)
    out = sinks.read_committed(spark, staging_dir, "staged_lines", staged.schema).filter(F.col("run_id") == run_id)
    return out.select(*INGEST_COLUMNS)


def order_corrections(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Orders edited or cancelled after they were staged; written as a report,
    posted orders, whose documents need a correction, apart from the others."""
    found = ops.order_corrections(_orders(spark, tables_dir), Tables(spark, tables_dir).staged_lines)
    path = f"{sinks.output_root(spark, output_dir)}/reports/order_corrections-{sinks.new_run_id()}"
    sinks.write_table(found, path, partition_by=["posted"])
    return spark.read.schema(found.schema).parquet(path).select(*found.columns)


def store_day_settlement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per store-day, how the landed orders were paid and what is still unpaid."""
    return ops.store_day_settlement(_orders(spark, tables_dir))


def bought_together(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Which products customers buy in the same order; written as a named table and a CSV with header."""
    return sinks.reported(spark, ops.bought_together(Tables(spark, tables_dir).staged_lines), "bought_together", output_dir)
