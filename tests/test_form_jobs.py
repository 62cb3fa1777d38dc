"""The form jobs end to end on sheets made up here, so that each returns rows."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from storeflow.plans import attendance, catalog, purchasing
from storeflow.sources import sinks
from tests.test_imports import CELLS, _form
from tests.test_repeated_runs import tables_with

PROMOTION = ["Sale", "March", "2024-03-01,2024-03-31", "NORA A, NORA B", None, "senin,rabu", "10:00-12:00"]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """The small tables with forms of each kind, and masters that know what these name."""
    folder = tmp_path_factory.mktemp("forms")
    new = [["new-1 ", "Tee", "1500", "Tops", "Tee"], ["new-2", "Cap", "x", "tops", None], [None, "no sku", "1", "Tops", None]]
    rows = _form("new.xlsx", "product", [], new, 2) + _form("known.xlsx", "product", [], [["T-1", "Tee", "1", "Tops", None]], 2)
    rows += _form("sale.xlsx", "promotion", PROMOTION, [[f"S{i:03d}", "Tee", "1", "9900"] for i in range(101)], 9)
    rows += _form("bad.xlsx", "promotion", [*PROMOTION[:5], "someday", None], [["S1", "Tee", "1", "9900"]], 9)
    rows += _form("move.xlsx", "transfer", ["2024-03-30", "NORA A", "NORA B", "NORA A - TOKO", "NORA B - TOKO"], [["T-1", None, "2"]], 7)
    day = lambda name, date, shift, out, late, title="staff": ["E1", name, "NORA A", "Office", title, date, shift, "09:00", "17:00", None, late, out, None]
    rows += _form("punches.xlsx", "attendance", [], [
        day("Ani", "2024-03-04", "RS1", "20:30", "09:20"), day("Ani", "2024-03-05", "R", "17:30", "10:01"),
        day("Ani", "2024-03-09", "R", "12:00", "09:00"), day("Ani", "2024-03-06", "office", "23:00", "09:00"),
        day("Ani", "2024-03-07", "R", "23:00", "09:00", "Manager")], 2)
    frame = spark.createDataFrame
    return tables_with(spark, str(folder), {
        "form_cells": frame(rows, CELLS),
        "product_master": frame([(100, "Tee", "T-1", None, 1, None, 1, "ops", dt.datetime(2024, 1, 1))],
                                "product_id long, product_name string, sku string, parent_ref string, category_id long, "
                                "category2_id long, flag_active int, created_by string, created_at timestamp_ntz"),
        "category_master": frame([(5, "group", "LADIES TOPS", 1), (3, "group", "TOPS", 1), (9, "parent", "TEE", 1)],
                                 "category_id long, level string, category_name string, flag_active int"),
        "stock_locations": frame([(1, 10, "NORA A", "001", "NORA A - TOKO"), (2, 11, "NORA B", "001", "NORA B - TOKO")],
                                 "location_id long, branch_id long, branch_name string, location_code string, location_name string")})


def test_product_rows_point_at_their_parents(spark, tables):
    rows = {r["sku"]: r for r in catalog.product_master_rows(spark, tables).collect()}
    assert rows.keys() == {"NEW-1", "NEW-2"}
    assert {r["parent_id"] for r in rows.values()} == {10, 11} and {r["product_id"] for r in rows.values()} == {101, 102}
    for r in rows.values():
        assert (r["parent_ref"], r["barcode"]) == (str(r["parent_id"]), f"RW1-{r['product_id']}-1")
        assert (r["category_id"], r["category2_id"], r["flag_active"]) == (1, 3, 1)


def test_new_products_are_committed_once(spark, tables, tmp_path):
    run = lambda: catalog.new_product_import(spark, tables, target=f"{tmp_path}/products", output_dir=f"{tmp_path}/out").collect()
    first = run()
    assert {(r["file_path"], r["sku"], r["category2_id"]) for r in first} == {("new.xlsx", "NEW-1", 3), ("new.xlsx", "NEW-2", 3)}
    refused = sinks.read_committed(spark, f"{tmp_path}/products", "rejected_files").collect()
    assert {(r["file_path"], r["reason"]) for r in refused} == {("known.xlsx", "sku_exists")}
    assert run() == []
    (request,) = spark.read.parquet(f"{tmp_path}/out/outbox").collect()
    assert [p["sku"] for p in json.loads(request["body"])["products"]] == ["NEW-1", "NEW-2"]


def test_transfers_are_committed_once(spark, tables, tmp_path):
    run = lambda: purchasing.transfer_order_import(spark, tables, target=f"{tmp_path}/moves", output_dir=str(tmp_path)).collect()
    (line,) = run()
    assert (line["file_path"], line["sheet_row"], line["product_id"], float(line["qty"])) == ("move.xlsx", 7, 100, 2.0)
    assert line["pt_number"].startswith("TRPT2404") and line["gdv_number"].startswith("TRGDV2404") and line["unit_cost"] > 0
    assert run() == []


def test_promotions_are_packed_by_the_hundred(spark, tables, tmp_path):
    found = {r["request_no"]: r for r in catalog.promotion_import(spark, tables, output_dir=str(tmp_path)).collect()}
    assert {n: r["item_count"] for n, r in found.items()} == {0: 100, 1: 1}
    promo = json.loads(found[1]["body"])[0]
    assert promo["promotion_title"] == "0210-S100" and promo["priority"] == 20 and promo["amount"] == 9900
    assert promo["valid_weekdays"] == ["Monday", "Wednesday"] and promo["range_time"] == [{"start": "10:00", "end": "12:00"}]
    assert {r["file_path"] for r in spark.read.parquet(f"{tmp_path}/rejects/promotions").collect()} == {"bad.xlsx"}
    batches = catalog.request_batches(spark, tables, output_dir=str(tmp_path)).collect()
    assert {(r["file_path"], r["kind"], r["request_no"], r["item_count"]) for r in batches} == {
        ("sale.xlsx", "promotion", 0, 100), ("sale.xlsx", "promotion", 1, 1), ("new.xlsx", "product", 0, 2), ("known.xlsx", "product", 0, 1)}


def test_sparse_product_requests(spark, tables, tmp_path):
    made = {r["file_path"]: r for r in catalog.pos_product_create_import(spark, tables, output_dir=str(tmp_path)).collect()}
    flags = {"continue_selling_when_sold_out": True, "is_active": True}
    assert json.loads(made["new.xlsx"]["body"])["products"] == [
        {"sku": "new-1", "name": "Tee", "price": "1500", "product_type": "Tee"} | flags, {"sku": "new-2", "name": "Cap", "price": "x"} | flags]
    changed = {r["file_path"]: r for r in catalog.pos_product_update_import(spark, tables, output_dir=str(tmp_path)).collect()}
    assert json.loads(changed["new.xlsx"]["body"])["products"] == [{"sku": "new-1", "name": "Tee", "price": 1500.0, "product_type": "Tee"} | flags]
    (refused,) = spark.read.parquet(f"{tmp_path}/rejects/product_updates").collect()
    assert (refused["sku"], refused["reason"]) == ("new-2", "price_not_a_number")


def test_pay_by_schedule(spark, tables):
    """Monday: out 20:30, 2.5 hours after 18:00, and 20 minutes late. Tuesday: 61 minutes late. Saturday: three hours worked."""
    (total,) = attendance.attendance_by_schedule(spark, tables).collect()
    assert (total["employee_id"], total["full_name"]) == ("E1", "Ani")
    assert (total["overtime"], total["meal"], total["late"]) == (20000 + 5 * 10000 + 6 * 10000, 15000, 15000 + 40000)
