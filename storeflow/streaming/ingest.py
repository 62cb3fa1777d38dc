"""Order ingest as a Structured Streaming query.

Landed POS responses arrive as Parquet files in a landing folder. Which orders
are staged already is keyed state of the stream: a micro-batch looks up only
the orders it brings, however many were staged before. Each batch is appended
to the staging table as a run of its own. ``foreachBatch`` is at-least-once;
because a replayed batch replaces its own run, a restart from the checkpoint
adds no duplicates and loses no batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.query import StreamingQuery

from storeflow.operators import orders as ops
from storeflow.operators.numbering import with_places
from storeflow.plans.orders import INGEST_COLUMNS, as_staged
from storeflow.sources import landing, sinks

LANDING_SCHEMA = T.StructType([
    T.StructField("landing_id", T.LongType()),
    T.StructField("endpoint", T.StringType()),
    T.StructField("window_start", T.TimestampNTZType()),
    T.StructField("window_end", T.TimestampNTZType()),
    T.StructField("page_no", T.IntegerType()),
    T.StructField("landed_at", T.TimestampNTZType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

#: Where a landed order comes first, lowest wins.
ARRIVAL = ["landed_at", "landing_id", "order_pos"]


def order_arrivals(pages: DataFrame, staged_orders: DataFrame) -> DataFrame:
    """A stream of rows of three kinds: every ``landed`` order of ``pages`` (parsed
    landings), the ids of the stream ``staged_orders`` of orders ``staged`` before,
    and each id of either that no earlier batch has brought (``unseen``).

    Only ids are kept as state, by Spark's own deduplication; orders pass by it.
    """
    landed = landing.orders_of_pages(pages).filter("http_status = 200 AND order.order_id IS NOT NULL") \
        .select("order.order_id", *ARRIVAL, "order")
    staged = staged_orders.select("order_id")
    unseen = landed.select("order_id").unionByName(staged).dropDuplicates(["order_id"])
    rows = landed.withColumn("kind", F.lit("landed"))
    for kind, ids in (("staged", staged), ("unseen", unseen)):
        rows = rows.unionByName(ids.withColumn("kind", F.lit(kind)), allowMissingColumns=True)
    return rows


def new_order_versions(arrivals: DataFrame) -> DataFrame:
    """The first landed version of each order that a batch of ``order_arrivals`` brings for the first time."""
    ids = {kind: arrivals.filter(F.col("kind") == kind).select("order_id") for kind in ("staged", "unseen")}
    first = arrivals.filter("kind = 'landed'").groupBy("order_id").agg(
        F.min_by(F.struct(*ARRIVAL, "order"), F.struct(*ARRIVAL)).alias("first"))
    return first.join(ids["unseen"], "order_id", "left_semi").join(ids["staged"], "order_id", "left_anti") \
        .select("order_id", "first.*")


def _stage_batch(spark: SparkSession, arrivals: DataFrame, staging_dir: str, run_id: str, base_max: int) -> None:
    """Append the new orders of one micro-batch as run ``run_id``."""
    with sinks.stage_tables():
        # Written once, since reading a batch again would run the stream's state again.
        orders = new_order_versions(sinks.cut_lineage(spark, arrivals, f"arrivals-{run_id}", staging_dir))
        stored = sinks.cut_lineage(spark, with_places(ops.order_rows(orders)), f"stream-{run_id}", staging_dir)
        earlier = sinks.earlier_rows(spark, staging_dir, "highest_id", run_id)
        highest = base_max if earlier is None else earlier.agg(F.max("id")).first()[0]
        sinks.document_sink(spark, {
            "staged_lines": as_staged(stored, F.lit(highest)),
            "highest_id": spark.createDataFrame([(highest + stored.count(),)], "id long"),
        }, staging_dir, run_id)


def _finish(query: StreamingQuery) -> None:
    try:
        query.awaitTermination()
    except Exception as error:
        if "_Stop" not in str(error):
            raise
    finally:
        if query.isActive:
            query.stop()


def order_ingest_stream(spark: SparkSession, landing_dir: str, base_staged: DataFrame, staging_dir: str,
                        checkpoint_dir: str, max_files_per_trigger: int = 1,
                        stop_after_batches: int | None = None) -> DataFrame:
    """Run the ingest stream over ``landing_dir`` until every landed file
    is processed (``availableNow``) and return the rows it staged.

    Files are taken in the order in which they arrived; within a batch the
    version that landed first counts. Bodies that cannot be used go to
    ``<staging_dir>/quarantine``. ``stop_after_batches`` stops the query early
    (to exercise a restart from the checkpoint); calling again continues where
    it stopped. Set ``spark.sql.streaming.stateStore.providerClass`` to the
    RocksDB provider when the order ids outgrow the executors' memory.
    """
    # The orders staged when the stream first started enter its state with the first batch.
    known, base_max = f"{staging_dir}/known_orders", base_staged.agg(F.max("id")).first()[0] or 0
    if not sinks.path_exists(spark, f"{known}/_SUCCESS"):
        base_staged.select("order_id").filter("order_id IS NOT NULL").distinct().write.mode("overwrite").parquet(known)
    done = {"n": 0}

    def handle(batch: DataFrame, batch_id: int) -> None:
        if stop_after_batches is not None and done["n"] >= stop_after_batches:
            raise _Stop()
        _stage_batch(spark, batch, staging_dir, f"batch-{batch_id:012d}", base_max)
        done["n"] += 1

    landings = spark.readStream.schema(LANDING_SCHEMA).option("maxFilesPerTrigger", max_files_per_trigger).parquet(landing_dir)
    pages = landing.parse_order_pages(landings)
    arrivals = order_arrivals(pages, spark.readStream.schema("order_id string").parquet(known))
    _finish(arrivals.writeStream.foreachBatch(handle).option("checkpointLocation", f"{checkpoint_dir}/orders")
            .trigger(availableNow=True).start())
    _finish(landing.page_rejects(pages).writeStream.option("checkpointLocation", f"{checkpoint_dir}/quarantine")
            .trigger(availableNow=True).start(f"{staging_dir}/quarantine"))
    empty = new_order_versions(order_arrivals(landing.parse_order_pages(spark.createDataFrame([], LANDING_SCHEMA)),
                                              spark.createDataFrame([], "order_id string")))
    columns = ops.order_rows(empty).select(*INGEST_COLUMNS).schema
    if not sinks.path_exists(spark, f"{staging_dir}/staged_lines"):
        return spark.createDataFrame([], columns)
    return sinks.read_committed(spark, staging_dir, "staged_lines", columns).select(*INGEST_COLUMNS)


class _Stop(Exception):
    """Raised inside a micro-batch to stop the stream early."""
