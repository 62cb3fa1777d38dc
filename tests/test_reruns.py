"""Reruns and refusals: imports do not create second documents, a loaded
day can be refused, and sheet dates parse in every accepted form."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from storeflow.functions.text import hhmm_minutes, sheet_date
from storeflow.plans import orders, purchasing
from tests.conftest import data_dir


def test_sheet_dates_and_punch_times(spark):
    df = spark.createDataFrame([("2024-02-09",), ("2024-02-09 00:00:00",), ("09/02/2024",), ("9/2/2024",),
                                ("45331",), ("45331.0",), ("soon",), ("",)], "v string")
    got = [r.d for r in df.select(sheet_date("v").alias("d")).collect()]
    assert got == [dt.date(2024, 2, 9)] * 6 + [None, None]
    t = spark.createDataFrame([("08:30",), ("23:59",), ("24:00",), ("99:99",), ("8:30",), ("",)], "v string")
    assert [r.m for r in t.select(hhmm_minutes("v").alias("m")).collect()] == [510, 1439, None, None, None, None]


def test_purchase_order_rerun_creates_no_second_order(spark, out_dir):
    d = data_dir("sf0.1")
    target = f"{out_dir}/po"
    first = purchasing.purchase_order_import(spark, d, target=target, output_dir=out_dir)
    n = first.count()
    again = purchasing.purchase_order_import(spark, d, target=target, output_dir=out_dir)
    assert n > 0 and again.count() == 0
    assert first.select("po_number").distinct().count() == first.select("file_path").distinct().count()


def test_loaded_day_can_be_refused(spark):
    d = data_dir("sf0.01")
    assert orders.new_orders(spark, d).count() > 0
    with pytest.raises(ValueError, match="already loaded"):
        orders.new_orders(spark, d, on_loaded_day="fail")


def test_every_staged_line_of_a_run_has_a_new_id(spark, out_dir):
    d = data_dir("sf0.001")
    staged = orders.order_ingest(spark, d, staging_dir=f"{out_dir}/s", output_dir=out_dir)
    base_max = spark.read.parquet(f"{d}/staged_lines.parquet").agg(F.max("id")).first()[0]
    ids = spark.read.parquet(f"{out_dir}/s/staged_lines").select("id")
    n = staged.count()
    assert ids.distinct().count() == n
    assert ids.agg(F.min("id"), F.max("id")).first() == (base_max + 1, base_max + n)
