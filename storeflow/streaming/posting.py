"""Sales posting as a Structured Streaming query.

Staged lines arrive as Parquet files. Each micro-batch posts the pending
lines it carries in one-day groups per store, numbering its documents after
every number already in the ERP or committed by earlier batches. A late
line for a day an earlier batch posted therefore makes an additional
document set with new numbers; late lines are posted, never dropped by a
watermark. Each batch is committed under its micro-batch id, so a replay
after a restart overwrites its own run instead of posting twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeflow.plans.sales import SalesRun, committed_posting, post_documents, posting_summary
from storeflow.sources import sinks


def sales_posting_stream(spark: SparkSession, staged_dir: str, tables_dir: str, target: str,
                         checkpoint_dir: str, max_files_per_trigger: int = 1, **kw) -> DataFrame:
    """Run the posting stream over the staged-line files in ``staged_dir``
    until all are processed and return one summary row per posted
    store-day and batch."""
    schema = spark.read.parquet(f"{tables_dir.rstrip('/')}/staged_lines.parquet").schema
    kw = {"start_date": None, "end_date": None} | kw  # the checkpoint moves past every line, so each must be posted
    state: dict = {}

    def handle(batch: DataFrame, batch_id: int) -> None:
        run_id = f"batch-{batch_id:012d}"
        staged, extra, line_ids = batch, None, None
        if sinks.path_exists(spark, f"{target}/_runs"):
            earlier = committed_posting(spark, target, exclude_run=run_id)
            staged = batch.join(earlier["posted_lines"], "id", "left_anti")
            extra, line_ids = earlier["numbers"], earlier["line_ids"]
        with sinks.stage_tables():
            run = SalesRun(spark, tables_dir, staged=staged, extra_numbers=extra, extra_line_ids=line_ids,
                           materialize=True, **kw)
            state["tables"] = post_documents(spark, run, target, run_id, target)

    stream = (spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger)
              .parquet(staged_dir))
    query = (stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint_dir)
             .trigger(availableNow=True).start())
    try:
        query.awaitTermination()
    finally:
        if query.isActive:
            query.stop()
    if "tables" not in state:
        # Nothing new arrived: describe the head tables from an empty run.
        probe = SalesRun(spark, tables_dir, staged=spark.createDataFrame([], schema), **kw)
        state["tables"] = {"so_head": probe.sales_orders[0], "do_head": probe.delivery_orders[0],
                           "gd_head": probe.goods_deliveries[0], "inv_head": probe.invoices[0]}
        if not sinks.path_exists(spark, f"{target}/_runs"):
            return posting_summary_empty(spark, state["tables"])
    return posting_summary(spark, target, state["tables"])


def posting_summary_empty(spark: SparkSession, tables: dict) -> DataFrame:
    return spark.createDataFrame([], "run_id string, sales_date date, branch_id long, so_number string, "
                                     "do_number string, gd_number string, head_total decimal(18,2), "
                                     "discount decimal(18,2), invoice_total decimal(18,6)")
