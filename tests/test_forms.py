"""Uploaded forms: splitting, purchase-order checks and pricing, rates,
transfers, catalog payloads and promotion parsing."""

import datetime as dt
import json
from decimal import Decimal

from storeflow.operators import catalog as cat
from storeflow.operators import promotions as promo
from storeflow.operators import purchasing as po
from storeflow.sources.workbooks import sheet_split

CELL_SCHEMA = "file_path string, folder string, sheet_row int, sheet_col int, value string"


def _cells(spark, folder, path, header, lines, first_line):
    rows = [(path, folder, r + 1, 2, v) for r, v in enumerate(header) if v is not None]
    for i, line in enumerate(lines):
        rows += [(path, folder, first_line + i, c + 1, v) for c, v in enumerate(line) if v is not None]
    return rows


def test_split_takes_layout_per_folder_and_keeps_copies_once(spark):
    rows = _cells(spark, "purchase_order", "p.xlsx", ["2024-01-09", "V", "B", "11", "IDR"],
                  [["A", "n", "2", "1000", "x"], ["", None, "", None, None], ["B", None, "3", "500", None]], 7)
    rows += [("p.xlsx", "purchase_order", 6, 1, "SKU"), rows[-1]]
    rows += [("v.xlsx", "vendor", 1, 1, "NAMA"), ("v.xlsx", "vendor", 2, 1, "cv a ")]
    split = sheet_split(spark.createDataFrame(rows, CELL_SCHEMA))
    got = {(r.file_path, r.section, r.sheet_row): r.fields for r in split.collect()}
    assert got[("p.xlsx", "header", 1)] == ["2024-01-09", "V", "B", "11", "IDR"]
    assert got[("p.xlsx", "line", 7)] == ["A", "n", "2", "1000", "x"]
    assert ("p.xlsx", "line", 8) not in got
    assert got[("p.xlsx", "line", 9)] == ["B", None, "3", "500", None]
    assert got[("v.xlsx", "header", 1)] == []
    assert got[("v.xlsx", "line", 2)] == ["cv a "]


def test_po_pricing_and_totals(spark):
    rows = _cells(spark, "purchase_order", "p.xlsx", ["2024-01-09", "V", "B", "11", "IDR"],
                  [["A", "n", "2", "1000", "1"], ["B", "n", "3", "500", "1"]], 7)
    split = sheet_split(spark.createDataFrame(rows, CELL_SCHEMA))
    pricing = po.po_line_pricing(split)
    got = sorted((float(r.net), float(r.line_total)) for r in pricing.collect())
    assert got == [(1500.0, 1665.0), (2000.0, 2220.0)]
    t = po.po_totals(pricing).first()
    assert (t.total_with_vat, t.net_total, t.total_qty, t.line_count) == (
        Decimal("3885.000000"), Decimal("3500.000000"), Decimal("5.000000"), 2)


def test_duplicate_skus_returns_every_occurrence_and_blank_skus_match(spark):
    rows = _cells(spark, "purchase_order", "p.xlsx", ["2024-01-09", "V", "B", "11", "IDR"],
                  [["A", "n", "1", "1"], ["a", "n", "1", "1"], ["A", "n", "1", "1"], [None, "n", "1", "1"],
                   [None, "m", "1", "1"]], 7)
    split = sheet_split(spark.createDataFrame(rows, CELL_SCHEMA))
    assert sorted(r.sheet_row for r in po.duplicate_skus(split).collect()) == [7, 9, 10, 11]


def test_rate_as_of_document_date(spark):
    rates = spark.createDataFrame(
        [("USD", dt.date(2024, 1, 1), Decimal(15000)), ("USD", dt.date(2024, 1, 10), Decimal(15500)),
         ("USD", dt.date(2024, 1, 10), None), ("EUR", dt.date(2024, 1, 1), None)],
        "currency string, rate_date date, rate decimal(18,6)")
    docs = spark.createDataFrame(
        [("a", dt.date(2023, 12, 31), "USD"), ("b", dt.date(2024, 1, 9), "USD"), ("c", dt.date(2024, 1, 10), "USD"),
         ("d", dt.date(2024, 1, 2), "IDR"), ("e", None, "USD"), ("f", dt.date(2024, 2, 1), "EUR"),
         ("g", dt.date(2024, 2, 1), "JPY")],
        "file_path string, po_date date, currency string")
    got = {r.file_path: (float(r.rate), r.rate_missing) for r in po.fx_rate_asof(docs, rates).collect()}
    assert got == {"a": (0.0, True), "b": (15000.0, False), "c": (15500.0, False), "d": (1.0, False),
                   "e": (0.0, True), "f": (0.0, True), "g": (0.0, True)}


def test_transfer_endpoints_enforce_uploader_branch(spark):
    locs = spark.createDataFrame(
        [(1, 10, "NORA A", "001", "NORA A - TOKO"), (2, 11, "NORA B ", "001", "NORA B - TOKO"),
         (3, 11, "nora b", "002", "NORA B - GUDANG")],
        "location_id long, branch_id long, branch_name string, location_code string, location_name string")
    heads = spark.createDataFrame(
        [("t1", "NORA A", "NORA B", "nora a - toko", "NORA B - TOKO", 10),
         ("t2", "NORA A", "NORA B", "NORA A - TOKO", "NORA B - TOKO", 11),
         ("t3", "NORA A", "NORA B", "NORA A - TOKO", "NORA B - TOKO", 1),
         ("t4", "NORA B", "NORA B", "NORA B - TOKO", "NORA B - GUDANG", 11)],
        "file_path string, src_branch string, dst_branch string, src_wh string, dst_wh string, "
        "submitter_branch_id long")
    got = {r.file_path: (r.source_location_id, r.dest_location_id, r.valid)
           for r in po.transfer_endpoints(heads, locs).collect()}
    assert got == {"t1": (1, -1, True), "t2": (None, -1, False), "t3": (1, -1, True), "t4": (2, 3, True)}


def test_category_match_by_suffix(spark):
    cats = spark.createDataFrame([(5, "group", "WOMEN TOPS"), (2, "group", "MEN TOPS"), (9, "type", "TOPS")],
                                 "category_id long, level string, category_name string")
    rows = spark.createDataFrame([("f", 2, "TOPS"), ("f", 3, "women tops"), ("f", 4, ""), ("f", 5, "SHOES")],
                                 "file_path string, sheet_row int, erp_category string")
    got = {r.sheet_row: r.category2_id for r in cat.category_match(rows, cats).collect()}
    assert got == {2: 2, 3: 5, 4: None, 5: None}


def test_product_payloads(spark):
    lines = spark.createDataFrame(
        [("f", 2, [" ab-1 ", "Tee nan", "1000", "TOPS", "Tops"]), ("f", 3, ["AB-2", "nan", None, "x", None]),
         ("f", 4, ["nan", "n", "5", None, None]), ("f", 5, ["AB-3", "m", "1e3x", None, None])],
        "file_path string, sheet_row int, fields array<string>")
    clean = cat.product_rows_clean(lines)
    got = {r.sheet_row: r for r in clean.collect()}
    assert (got[2].sku, got[2].product_name, got[2].valid) == ("AB-1", "TEE NAN", True)
    assert got[3].valid is False and got[4].valid is False
    full = {r.sheet_row: json.loads(r.payload) for r in cat.create_payload_full(clean.filter("valid")).collect()}
    assert full[2]["price"] == "1000" and full[2]["product_type"] == "TOPS" and full[2]["barcode"] == "AB-1"
    sheet = {r.sheet_row: json.loads(r.payload) for r in cat.create_payload_sheet(cat.sheet_values(lines)).collect()}
    assert sheet[3] == {"sku": "AB-2", "continue_selling_when_sold_out": True, "is_active": True}
    assert 4 not in sheet
    ok, rejects = cat.update_payload(cat.sheet_values(lines))
    upd = {r.sheet_row: json.loads(r.payload) for r in ok.collect()}
    assert upd[2]["price"] == 1000 and upd[2]["name"] == "Tee nan"
    assert [r.sheet_row for r in rejects.collect()] == [5]


def test_promotion_header_and_rules(spark):
    header = spark.createDataFrame(
        [("p", ["PROMO", "Deal", "2024-02-10", "NORA A, NORA  B", None, "senin, sabtu", "10:00-10:59, bad"]),
         ("q", ["P", None, "2024-02-10,2024-02-12", None, "T1", "funday", None])],
        "file_path string, header array<string>")
    parsed = {r.file_path: r for r in promo.promo_header_parse(header).collect()}
    p = parsed["p"]
    assert (p.start_date, p.end_date) == ("02/10/2024", "02/10/2024")
    assert p.outlets == ["NORA A", "NORA B"]
    assert p.weekdays == ["Monday", "Saturday"]
    assert [(r.start, r.end) for r in p.ranges] == [("10:00", "10:59")]
    assert p.bad is False and parsed["q"].bad is True
    lines = spark.createDataFrame([("p", 9, ["X1", "n", "2", "5000"]), ("p", 10, [None, "n", "1", "1"])],
                                  "file_path string, sheet_row int, fields array<string>")
    rules = promo.promo_rules(lines, promo.promo_header_parse(header), dt.date(2024, 2, 10)).collect()
    assert len(rules) == 1
    body = json.loads(rules[0].payload)
    assert rules[0].promotion_title == "0210-X1" and body["priority"] == 20
    assert body["promotion_type"] == "product" and body["item"] == "X1" and body["amount"] == 5000
    assert body["valid_weekdays"] == ["Monday", "Saturday"] and body["description"] == "PROMO Deal"


def test_promotion_requests_of_100(spark):
    payloads = spark.createDataFrame([("f", 9 + i, json.dumps({"i": i})) for i in range(250)],
                                     "file_path string, sheet_row int, payload string")
    req = {r.request_no: r for r in promo.promotion_requests(payloads).collect()}
    assert {k: v.item_count for k, v in req.items()} == {0: 100, 1: 100, 2: 50}
    assert [x["i"] for x in json.loads(req[2].body)] == list(range(200, 250))


def test_new_vendors(spark):
    names = spark.createDataFrame([(" cv baru ",), ("CV BARU",), ("",), ("ud lama",), ("  ",)], "value string")
    sup = spark.createDataFrame([(7, "UD LAMA  "), (3, "x")], "supplier_id long, store_name string")
    rows, rejects = cat.new_vendors(names, sup)
    assert [(r.supplier_id, r.store_name) for r in rows.collect()] == [(8, "CV BARU")]
    assert [r.store_name for r in rejects.collect()] == ["UD LAMA"]


def test_manual_create_payload(spark):
    rows = spark.createDataFrame([("f", 2, "AB-9", "", "TOPS", "100"), ("f", 3, "", "X", "", "")],
                                 "file_path string, sheet_row int, sku string, name string, pos_category string, "
                                 "price string")
    got = [json.loads(r.payload) for r in cat.create_payload_manual(rows).collect()]
    assert got == [{"sku": "AB-9", "barcode": "AB-9", "type": "standard", "taxable": True, "track_inventory": True,
                    "continue_selling_when_sold_out": True, "is_active": True, "product_type": "TOPS",
                    "price": "100"}]
