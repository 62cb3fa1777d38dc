"""The posted-line ledger and the committed documents of posting runs."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from storeflow.plans import posted, sales
from storeflow.sources import sinks
from tests.conftest import data_dir

ALWAYS = {"start_date": None, "end_date": None}


def test_ledger_laws(spark, tmp_path, monkeypatch):
    folder, target, out = data_dir("sf0.001"), f"{tmp_path}/documents", str(tmp_path)
    flags = posted.posted_ledger_replay(spark, folder, target, out)
    ledger = lambda: sorted(r["id"] for r in sinks.read_committed(spark, target, "posted_lines").collect())
    ids = ledger()
    joined = sales.sales_master_join(spark, folder, out, **ALWAYS).select("id").distinct()
    assert ids == sorted(r["id"] for r in joined.collect()) and len(ids) == len(set(ids))
    staged = {r["id"]: r["is_sync"] for r in spark.read.parquet(f"{folder}/staged_lines.parquet").select("id", "is_sync").collect()}
    for row in flags.collect():
        assert row["in_ledger"] == (row["id"] in set(ids))
        assert row["is_sync"] == (True if row["in_ledger"] else staged.pop(row["id"], None))
    assert sales.sales_posting(spark, folder, out, target=target).count() == 0 and ledger() == ids
    monkeypatch.setattr(sales.docs, "customer_expenses", lambda heads: heads.select(F.raise_error(F.lit("made up")).alias("x")))
    with pytest.raises(Exception, match="made up"):
        sales.sales_posting(spark, folder, out, "failed", f"{tmp_path}/fresh")
    assert sinks.committed_runs(spark, f"{tmp_path}/fresh").count() == 0


def test_documents_equal_those_of_the_single_jobs(spark, tmp_path):
    folder, out = data_dir("sf0.001"), str(tmp_path)
    found = posted.sales_posting_documents(spark, folder, output_dir=out)
    keys = ["sales_date", "branch_id", "location_id", "customer_location_id", "pos_product_id", "product_id", "qty"]
    jobs = {"SO": (sales.sales_orders, "so_number", "price"), "DO": (sales.delivery_orders, "do_number", None),
            "GDV": (sales.goods_deliveries, "gd_number", "unit_cost"), "INV": (sales.sales_invoices, "inv_number", "price")}
    for kind, (job, number, price) in jobs.items():
        value = F.col(price).cast("double") if price else F.lit(0.0)
        want = job(spark, folder, output_dir=out, **ALWAYS).select(F.col(number).alias("trans_num"), *keys, value.alias("price"))
        own = found.filter(F.col("doc_type") == kind).select(want.columns)
        assert own.count() > 0 and own.exceptAll(want).count() == 0 and want.exceptAll(own).count() == 0
    child, parent = found.alias("c"), found.alias("p")
    linked = child.join(parent, F.expr("c.parent_line_id = p.line_id AND c.ref_num = p.trans_num AND c.product_id = p.product_id "
                                       "AND c.outlet_name = p.outlet_name AND c.pos_product_id = p.pos_product_id"))
    assert linked.count() == found.filter("doc_type != 'SO'").count()
