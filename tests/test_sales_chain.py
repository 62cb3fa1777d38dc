"""The sales chain on a hand-traced store-day, and document numbering."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from storeflow.operators import documents as docs
from storeflow.operators import numbering as num
from storeflow.operators import sales as ops
from storeflow.operators.purchasing import line_batches

D = Decimal


def _masters(spark):
    locations = spark.createDataFrame(
        [(1, 10, "NORA TEST MALL ", "001", "NORA TEST MALL - TOKO"), (2, 10, "NORA TEST MALL ", "002", "G"),
         (3, 11, "KAVI MALL", "001", "K")],
        "location_id long, branch_id long, branch_name string, location_code string, location_name string")
    customers = spark.createDataFrame(
        [(500, 300, "CASH", " 10", "a"), (501, 300, "CASH", "10", "b"), (502, 301, "X", "n/a", "c")],
        "customer_location_id long, customer_id long, customer_name string, website string, address string")
    products = spark.createDataFrame([(1, "A", "SKU-A"), (2, "B", "sku-b ")],
                                     "product_id long, product_name string, sku string")
    return locations, customers, products


def _staged(spark):
    t = dt.datetime(2024, 1, 5, 10, 0)
    # (id, order, sku, qty, base_price, subtotal, tax, points, voucher): order 1 pays 1,000 in
    # points and 110 in vouchers spread over its two priced lines; order 2 pays cash.
    rows = [
        (1, "o1", "SKU-A", "2", "11100", "22200", "2200", "500", "55"),
        (2, "o1", "SKU-B", "1", "5550", "5550", "550", "500", "55"),
        (3, "o1", "GIFT", "1", "1", "1", "0", "0", "0"),
        (4, "o2", "sku-a", "1", "11100", "11100", "1100", "0", "0"),
    ]
    return spark.createDataFrame(
        [(i, o, t, "nora test mall", "pos-" + s.upper(), s, D(q), D(b), D(sub), D(tax), D(p), D(v), None)
         for i, o, s, q, b, sub, tax, p, v in rows],
        "id long, order_id string, order_date timestamp_ntz, outlet_name string, product_id string, sku string, "
        "quantity decimal(18,6), base_price decimal(18,6), subtotal_detail decimal(18,6), "
        "tax_amount decimal(18,6), amount_point decimal(18,6), amount_voucher decimal(18,6), is_sync boolean")


def _daily(spark):
    locations, customers, products = _masters(spark)
    scope = ops.store_scope(locations)
    pending = ops.pending_sales_lines(_staged(spark), scope).withColumnRenamed("product_id", "product_id_pos")
    joined = ops.sales_master_join(pending, products, locations, customers)
    return ops.daily_product_sales(joined)


def test_hand_traced_store_day(spark):
    daily = _daily(spark)
    rows = {(r.sku.strip().upper(), r.customer_location_id): r for r in daily.collect()}
    # one cash customer with two sites doubles every product row
    assert len(rows) == 4
    a, b = rows[("SKU-A", 500)], rows[("SKU-B", 500)]
    assert (a.price, a.qty, a.tot_price) == (D("10000.00"), D("3"), D("33300.00"))
    assert (b.price, b.qty, b.tot_price) == (D("5000.00"), D("1"), D("5550.00"))
    assert (a.amt_point, a.amt_voucher) == (D("500.00"), D("55.00"))
    one_site = daily.filter(F.col("customer_location_id") == 500)
    totals = ops.store_day_totals(one_site).first()
    assert totals.grand_total == D("37740.00")
    assert totals.discount == D("1000.00")
    inv = ops.invoice_totals(one_site, ops.store_day_totals(one_site)).first()
    assert inv.invoice_total == D("37740.000000")


def test_zero_quantity_gives_null_price(spark):
    j = spark.createDataFrame(
        [(dt.date(2024, 1, 1), 1, 1, 1, 1, "S", 1, "p", "A", D(5), D(1), D(1), D(0), D(0)),
         (dt.date(2024, 1, 1), 1, 1, 1, 1, "S", 1, "p", "A", D(5), D(1), D(-1), D(0), D(0))],
        "sales_date date, branch_id long, location_id long, customer_id long, customer_location_id long, "
        "outlet_name string, product_id long, product_id_pos string, master_sku string, subtotal_detail decimal(18,6), "
        "tax_amount decimal(18,6), quantity decimal(18,6), amount_point decimal(18,6), amount_voucher decimal(18,6)")
    assert ops.daily_product_sales(j).first().price is None


def test_numbers_continue_per_period_and_refuse_overflow(spark):
    existing = spark.createDataFrame([("TRSO2401050041",), ("TRSO2401050041X",), ("trso2401059999",)],
                                     "trans_num string")
    last = num.last_document_number(existing)
    heads = spark.createDataFrame([(dt.date(2024, 1, 5), "B"), (dt.date(2024, 1, 5), "A"),
                                   (dt.date(2024, 1, 6), "A")], "d date, name string")
    got = {(r.d, r.name): r.n for r in num.assign_numbers(heads, last, "so", "d", ["name"], "n").collect()}
    assert got == {(dt.date(2024, 1, 5), "A"): "TRSO2401050042", (dt.date(2024, 1, 5), "B"): "TRSO2401050043",
                   (dt.date(2024, 1, 6), "A"): "TRSO2401060001"}
    full = spark.createDataFrame([("TRSO2401059999",)], "trans_num string")
    with pytest.raises(Exception, match="counter"):
        num.assign_numbers(heads, num.last_document_number(full), "so", "d", ["name"], "n").collect()


def test_surrogate_ids_are_consecutive_per_group(spark):
    rows = spark.createDataFrame([(g, i) for g in ("a", "b", "c") for i in range(3 if g != "b" else 2)],
                                 "g string, i int")
    got = sorted((r.g, r.i, r.line_id) for r in num.surrogate_ids(rows, F.lit(100), ["g"], ["i"]).collect())
    ids = [x[2] for x in got]
    assert sorted(ids) == list(range(101, 109))
    for g in "abc":
        mine = sorted(x[2] for x in got if x[0] == g)
        assert mine == list(range(mine[0], mine[0] + len(mine)))


def test_line_batches_of_300(spark):
    lines = spark.createDataFrame([("f", 7 + i) for i in range(601)], "file_path string, sheet_row int")
    sizes = sorted(r["count"] for r in line_batches(lines).groupBy("batch").count().collect())
    assert sizes == [1, 300, 300]


def test_status_transitions_are_guarded(spark):
    erp = spark.createDataFrame(
        [(1, "SO", "S1", None, None, 4, 3), (2, "DO", "D1", "S1", None, 3, 1), (3, "DO", "D2", "S1", None, 2, 1),
         (4, "GDV", "G1", "D1", "Sales Delivery", 3, 1), (5, "GDV", "G1", "D1", "Sales Delivery", 3, 2),
         (6, "GDV", "G2", "D9", "Sales Delivery", 3, 1), (7, "GDV", "T1", "D1", "Transfer Request", 3, 1)],
        "doc_line_id long, doc_type string, trans_num string, ref_num string, delivery_type string, "
        "head_status int, line_status int")
    got = {r.doc_line_id: (r.head_status, r.line_status) for r in docs.status_transitions(erp).collect()}
    assert got == {2: (5, 1), 3: (2, 1), 4: (4, 4), 5: (4, 2), 6: (3, 1), 7: (3, 1)}


def test_numbers_by_run_date_continue_that_month(spark):
    existing = spark.createDataFrame([("TRPT24040000007",), ("TRPT24030000099",)], "trans_num string")
    heads = spark.createDataFrame([("b",), ("a",)], "f string")
    got = {r.f: r.n for r in num.assign_numbers(heads, num.last_document_number(existing), "pt",
                                                dt.date(2024, 4, 1), ["f"], "n").collect()}
    assert got == {"a": "TRPT24040000008", "b": "TRPT24040000009"}


def test_posted_lines_point_at_their_parents(spark, tmp_path):
    from storeflow.plans import sales as plans
    from storeflow.sources import sinks
    from tests.conftest import data_dir

    d = data_dir("sf0.001")
    target = str(tmp_path / "docs")
    summary = plans.sales_posting(spark, d, target=target, output_dir=str(tmp_path))
    assert summary.count() > 0
    so = spark.read.parquet(f"{target}/so_line")
    do = spark.read.parquet(f"{target}/do_line")
    gd = spark.read.parquet(f"{target}/gd_line")
    inv = spark.read.parquet(f"{target}/inv_line")
    m = spark.read.parquet(f"{d}/erp_docs.parquet").agg(F.max("doc_line_id")).first()[0]
    n = so.count()
    ids = sorted(r.so_line_id for r in so.select("so_line_id").collect())
    assert ids == list(range(m + 1, m + n + 1))
    assert do.join(so, "so_line_id").count() == n == do.select("do_line_id").distinct().count()
    assert gd.join(do.select("do_line_id"), "do_line_id").count() == n
    assert inv.join(gd.select("gd_line_id"), "gd_line_id").count() == n
    assert inv.agg(F.max("inv_line_id")).first()[0] == m + 4 * n
    assert sinks.committed_runs(spark, target).count() == 1


def test_posting_run_closes_its_documents(spark, tmp_path):
    from storeflow.plans import sales as plans
    from tests.conftest import data_dir

    target = str(tmp_path / "docs")
    plans.sales_posting(spark, data_dir("sf0.001"), target=target, output_dir=str(tmp_path))
    upd = spark.read.parquet(f"{target}/status_updates")
    got = {(r.doc_type, r.head_status, r.line_status) for r in upd.collect()}
    assert got == {("DO", 5, 3), ("GDV", 4, 4)}


def test_posting_again_into_the_same_target_posts_nothing(spark, tmp_path):
    from storeflow.plans import sales as plans
    from tests.conftest import data_dir

    d, target = data_dir("sf0.001"), str(tmp_path / "docs")
    first = plans.sales_posting(spark, d, target=target, output_dir=str(tmp_path)).count()
    second = plans.sales_posting(spark, d, target=target, output_dir=str(tmp_path)).count()
    assert first > 0 and second == 0
