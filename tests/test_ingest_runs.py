"""Ingest runs into one staging table: what a later run reads, and a stream of landings whose ids and times disagree."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from storeflow.operators.numbering import sequential_ids, with_places
from storeflow.plans import orders
from storeflow.sources import sinks
from storeflow.streaming.ingest import LANDING_SCHEMA, order_ingest_stream

DAY = dt.datetime(2024, 3, 1)


def page(landing_id, hour, *found, status=200):
    """A landed page, made up for the test, with orders given as (order id, quantity)."""
    body = {"has_next_item": False, "orders": [
        {"order_id": name, "order_date": "2024-03-01T09:00:00", "modified_at": f"2024-03-01T{hour:02d}:30:00.000001",
         "outlet_name": "Ünder \"Road\"", "transactions": [{"gateway": "points", "amount": 2.5}],
         "order_details": [{"order_detail_id": f"{name}-{i}", "sku": "A", "quantity": quantity, "base_price": 123456789012.123456}
                           for i in range(2)]}
        for name, quantity in found]}
    return (landing_id, "orders", None, None, 1, DAY + dt.timedelta(hours=hour), status, json.dumps(body))


@pytest.fixture()
def tables(spark, tmp_path):
    """A folder of tables holding only landings and one staged line; returns it and a writer of landings."""
    staged = spark.createDataFrame([(7, "old")], "id long, order_id string")
    staged.write.parquet(f"{tmp_path}/tables/staged_lines.parquet")

    def land(*pages):
        spark.createDataFrame(pages, LANDING_SCHEMA).write.mode("append").parquet(f"{tmp_path}/tables/pos_landing.parquet")

    return f"{tmp_path}/tables", land


def quantities(rows):
    return {r["order_id"]: float(r["quantity"]) for r in rows.collect()}


def test_a_later_run_reads_only_new_landings(spark, tables, tmp_path):
    folder, land = tables
    staging, out = f"{tmp_path}/staging", f"{tmp_path}/out"
    land(page(1, 1, ("a", 1), ("old", 9)), page(2, 2, ("a", 2), ("b", 1)), page(3, 3, ("c", 1), status=500))
    run = lambda name, **window: orders.order_ingest(spark, folder, staging_dir=staging, output_dir=out, run_id=name, **window)
    read = lambda name: sorted(r["landing_id"] for r in spark.read.parquet(f"{staging}/read_landings/run_id={name}").collect())
    assert quantities(run("first")) == {"a": 1.0, "b": 1.0} and read("first") == [1, 2, 3]
    land(page(0, 4, ("a", 5), ("d", 1)), page(9, 5, ("e", 1)))
    assert quantities(run("second")) == {"d": 1.0, "e": 1.0} and read("second") == [0, 9]
    assert run("third").count() == 0 and read("third") == []
    ids = [r["id"] for r in sinks.read_committed(spark, staging, "staged_lines").collect()]
    assert sorted(ids) == list(range(8, 16))
    assert quantities(run("second")) == {"d": 1.0, "e": 1.0}, "a rerun replaces its own run"
    assert not os.listdir(f"{out}/stage") and not os.listdir(f"{staging}/stage")


def test_a_wider_window_reads_landings_again(spark, tables, tmp_path):
    folder, land = tables
    land(page(1, 1, ("a", 1)), page(2, 5, ("b", 1)))
    run = lambda **window: quantities(orders.order_ingest(spark, folder, staging_dir=f"{tmp_path}/s", output_dir=f"{tmp_path}/o", **window))
    assert run(end="2024-03-01 03:00:00") == {"a": 1.0}
    assert run(end="2024-03-01 02:00:00") == {}
    assert run(start="2024-03-01 00:00:00", end="2024-03-02 00:00:00") == {"b": 1.0}
    assert run() == {}


def test_stream_equals_batch_when_ids_and_landing_times_disagree(spark, tables, tmp_path):
    folder, land = tables
    pages = [page(9, 1, ("a", 1), ("b", 1), ("old", 3)), page(4, 2, ("a", 2), ("c", 1)), page(8, 3, ("c", 2), ("d", 1), ("d", 2)),
             page(1, 4, ("b", 7), ("e", 1)), page(2, 5, ("f", 1), status=404), (3, "orders", None, None, 1, DAY, 200, "{broken")]
    land(*pages)
    for i, own in enumerate([pages[:1], pages[1:3], pages[3:]]):
        spark.createDataFrame(own, LANDING_SCHEMA).coalesce(1).write.parquet(f"{tmp_path}/landing/{i}")
    staging = f"{tmp_path}/stream"
    args = (spark, f"{tmp_path}/landing/*", spark.read.parquet(f"{folder}/staged_lines.parquet"), staging, f"{tmp_path}/checkpoint")
    assert 0 < order_ingest_stream(*args, stop_after_batches=1).count() < 10
    streamed = order_ingest_stream(*args)
    batch = orders.order_ingest(spark, folder, output_dir=f"{tmp_path}/out")
    assert quantities(streamed) == {"a": 1.0, "b": 1.0, "c": 1.0, "d": 1.0, "e": 1.0}
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0
    ids = [r["id"] for r in sinks.read_committed(spark, staging, "staged_lines").collect()]
    assert sorted(ids) == list(range(8, 8 + batch.count()))
    assert {r["landing_id"] for r in spark.read.parquet(f"{staging}/quarantine").collect()} == {2, 3}


def test_ids_do_not_depend_on_how_a_table_is_split(spark, tmp_path):
    with_places(spark.range(1000).repartition(3)).write.parquet(f"{tmp_path}/rows")
    stored = spark.read.parquet(f"{tmp_path}/rows")
    found = [sequential_ids(stored.repartition(n), F.lit(5), "new").orderBy("id").collect() for n in (1, 7)]
    assert found[0] == found[1] and sorted(r["new"] for r in found[0]) == list(range(6, 1006))


def test_stage_tables_go_with_their_job(spark, tmp_path):
    @sinks.stage_tables()
    def job(fail):
        rows = sinks.cut_lineage(spark, spark.range(3), "rows", str(tmp_path))
        if fail:
            sinks.cut_lineage(spark, rows.select(F.raise_error(F.lit("made up"))), "bad", str(tmp_path))
        return sinks.written(spark, rows, "kept", str(tmp_path))

    assert job(False).count() == 3
    with pytest.raises(Exception, match="made up"):
        job(True)
    assert not os.listdir(f"{tmp_path}/stage")
