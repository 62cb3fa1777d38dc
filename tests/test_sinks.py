"""Document runs: commit marker, idempotent reruns, invisible failed runs."""

import datetime as dt
import glob

from pyspark.sql import functions as F

from storeflow.plans import documents, sales
from storeflow.sources import sinks
from tests.conftest import data_dir


def test_rerun_with_same_run_id_keeps_rows_once(spark, out_dir):
    d = data_dir("odd")
    target = f"{out_dir}/docs"
    first = documents.document_sink(spark, d, run_id="r1", target=target)
    n = first.count()
    again = documents.document_sink(spark, d, run_id="r1", target=target)
    erp = spark.read.parquet(f"{d}/erp_docs.parquet").select(*documents.VISIBLE)
    assert again.count() == n == erp.count()
    assert again.exceptAll(erp).count() == 0 and erp.exceptAll(again).count() == 0


def test_uncommitted_run_is_invisible(spark, out_dir):
    target = f"{out_dir}/t"
    rows = spark.createDataFrame([(1, "x")], "id long, v string")
    sinks.document_sink(spark, {"t": rows}, target, "ok")
    # a run whose tables were written but whose marker never was
    rows.withColumn("run_id", F.lit("broken")).write.mode("append").partitionBy("run_id").parquet(f"{target}/t")
    got = sinks.read_committed(spark, target, "t", rows.schema).collect()
    assert [(r.id, r.run_id) for r in got] == [(1, "ok")]


def test_report_sink_writes_csv_with_header(spark, out_dir):
    df = spark.createDataFrame([(1, dt.date(2024, 1, 1))], "a long, d date")
    written = sinks.report_sink(spark, {"r": df}, out_dir, fmt="both")
    back = spark.read.option("header", True).csv(f"{out_dir}/r_csv").collect()
    assert back[0]["a"] == "1" and written["r"].endswith("/r")


def test_document_queries_write_heads_lines_and_links(spark, out_dir):
    tables_dir = data_dir("sf0.01")
    lines = sales.delivery_orders(spark, tables_dir, out_dir)
    (target,) = glob.glob(f"{out_dir}/documents/do-*")
    heads, links = (sinks.read_committed(spark, target, name) for name in ("do_head", "do_so_link"))
    assert 0 < heads.count() == links.count() == lines.select("do_number").distinct().count()
    assert lines.join(links, ["do_number", "so_number"], "left_anti").isEmpty()


def test_lines_without_a_master_are_reported(spark, out_dir):
    tables_dir = data_dir("sf0.01")
    sales.sales_master_join(spark, tables_dir, out_dir)
    (report,) = glob.glob(f"{out_dir}/exceptions/sales_master_join-*")
    assert spark.read.parquet(report).count() == sales.sales_master_rejects(spark, tables_dir).count() > 0
