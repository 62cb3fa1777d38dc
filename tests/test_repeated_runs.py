"""Second runs into one target: nothing is posted twice or lost, no number is given twice."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from storeflow.operators.catalog import update_payload
from storeflow.functions.text import nan_to_empty
from storeflow.plans import catalog, purchasing, sales
from storeflow.sources import sinks
from storeflow.sources.workbooks import _number_text
from tests.conftest import data_dir


def tables_with(spark, folder: str, changed: dict) -> str:
    """A folder of the small tables in which some are replaced."""
    source = data_dir("sf0.001")
    for file in os.listdir(source):
        name = file.removesuffix(".parquet")
        if name in changed:
            changed[name].write.parquet(f"{folder}/{file}")
        else:
            os.symlink(f"{source}/{file}", f"{folder}/{file}")
    return folder


def test_a_line_without_a_master_posts_once_its_sku_is_known(spark, tmp_path):
    """The second of two April lines, made up from a staged one, has an unknown SKU at first."""
    source = data_dir("sf0.001")
    staged = spark.read.parquet(f"{source}/staged_lines.parquet")
    ids = [r["id"] for r in sales.sales_master_join(spark, source).select("id").distinct().orderBy("id").limit(1).collect()]
    line = staged.filter(F.col("id").isin(ids)).withColumn("order_date", F.lit(dt.datetime(2024, 4, 2, 10)).cast("timestamp_ntz"))
    two = line.unionByName(line.withColumn("id", F.col("id") + 1_000_000).withColumn("sku", F.lit("NEW-SKU")))
    (tmp_path / "a").mkdir()
    (tmp_path / "b").mkdir()
    before = tables_with(spark, str(tmp_path / "a"), {"staged_lines": two})
    target, out = str(tmp_path / "target"), str(tmp_path / "out")
    assert sales.sales_posting(spark, before, out, "first", target).count() == 1
    posted = lambda: {r["id"] for r in sinks.read_committed(spark, target, "posted_lines").collect()}
    assert posted() == set(ids)
    products = spark.read.parquet(f"{source}/product_master.parquet")
    new = products.limit(1).withColumn("product_id", F.lit(99_999_999).cast("long")).withColumn("sku", F.lit("NEW-SKU"))
    after = tables_with(spark, str(tmp_path / "b"), {"staged_lines": two, "product_master": products.unionByName(new)})
    assert sales.sales_posting(spark, after, out, "second", target).count() == 1
    assert posted() == {ids[0], ids[0] + 1_000_000}
    assert sales.sales_posting(spark, after, out, "third", target).count() == 0


def test_a_later_purchase_order_gets_a_fresh_number(spark, tmp_path):
    source = data_dir("sf0.1")
    target, out = str(tmp_path / "target"), str(tmp_path / "out")
    files = sorted(r["file_path"] for r in purchasing.purchase_orders(spark, source).select("file_path").distinct().collect())
    cells = spark.read.parquet(f"{source}/form_cells.parquet")
    for name, wanted in (("a", files[1:2]), ("b", files[:2])):
        (tmp_path / name).mkdir()
        for file in os.listdir(source):
            if file == "form_cells.parquet":
                cells.filter(F.col("file_path").isin(wanted)).write.parquet(f"{tmp_path}/{name}/{file}")
            else:
                os.symlink(f"{source}/{file}", f"{tmp_path}/{name}/{file}")
    first = {r["po_number"] for r in purchasing.purchase_order_import(spark, f"{tmp_path}/a", target=target, output_dir=out).collect()}
    second = purchasing.purchase_order_import(spark, f"{tmp_path}/b", target=target, output_dir=out).collect()
    assert {r["file_path"] for r in second} == {files[0]}
    assert len(first) == 1 and not first & {r["po_number"] for r in second}


def test_vendors_of_an_earlier_run_are_known(spark, tmp_path):
    target = str(tmp_path / "suppliers")
    source = data_dir("sf0.1")
    assert catalog.new_vendors(spark, source, str(tmp_path), target=target).count() > 0
    assert catalog.new_vendors(spark, source, str(tmp_path), target=target).count() == 0


def test_a_rerun_replaces_its_tables_and_a_failed_one_is_hidden(spark, tmp_path):
    target = str(tmp_path)
    rows = spark.createDataFrame([(1,), (2,)], "x int")
    read = lambda: sorted(r["x"] for r in sinks.read_committed(spark, target, "t", rows.schema).collect())
    sinks.document_sink(spark, {"t": rows}, target, "one")
    assert read() == [1, 2]
    sinks.document_sink(spark, {"t": rows.limit(0)}, target, "one")
    assert read() == []
    sinks.document_sink(spark, {"t": rows}, target, "one")
    with pytest.raises(Exception, match="made up"):
        sinks.document_sink(spark, {"t": rows.withColumn("x", F.raise_error(F.lit("made up")).cast("int"))}, target, "one")
    assert read() == []


def test_prices_and_text_from_sheets(spark):
    prices = ["12", "1.50", "", "NaN", "Infinity", "5d", "1e3", "x"]
    rows = spark.createDataFrame([("f", i, "S", "n", p, "c") for i, p in enumerate(prices)],
                                 "file_path string, sheet_row int, sku string, name string, price string, pos_category string")
    ok, bad = update_payload(rows)
    assert {r["sheet_row"] for r in ok.collect()} == {0, 1, 2} and bad.count() == 5
    text = spark.createDataFrame([("\t a b\r\n",), ("\u00a0nan ",), (None,)], "v string")
    assert [r[0] for r in text.select(nan_to_empty("v")).collect()] == ["a b", "", ""]
    assert [_number_text(x) for x in ("1E+17", "0.0000001", "12.50", "3", "-0.1", "0")] == [
        "100000000000000000", "0.0000001", "12.5", "3", "-0.1", "0"]
