"""Purchase-order and transfer imports end to end on forms built here,
including a bad file that must not affect the good ones."""

import datetime as dt
from decimal import Decimal

from storeflow.operators import numbering as num
from storeflow.operators import purchasing as po
from storeflow.sources.workbooks import form_files, sheet_split

CELLS = ("file_path string, folder string, submitted_by string, submitter_branch_id long, "
         "uploaded_at timestamp_ntz, sheet_row int, sheet_col int, cell_type string, value string")


def _form(path, folder, header, lines, first_line, by="ops01", branch=1):
    t = dt.datetime(2024, 4, 1)
    rows = [(path, folder, by, branch, t, r + 1, 2, "s", v) for r, v in enumerate(header) if v is not None]
    for i, line in enumerate(lines):
        rows += [(path, folder, by, branch, t, first_line + i, c + 1, "s", v) for c, v in enumerate(line)
                 if v is not None]
    return rows


def _masters(spark):
    locs = spark.createDataFrame(
        [(1, 10, "NORA A", "001", "NORA A - TOKO"), (2, 11, "NORA B", "001", "NORA B - TOKO")],
        "location_id long, branch_id long, branch_name string, location_code string, location_name string")
    prods = spark.createDataFrame([(100, "Tee", "T-1"), (101, "Cap", "C-1")],
                                  "product_id long, product_name string, sku string")
    sups = spark.createDataFrame([(7, "UD MAJU")], "supplier_id long, store_name string")
    layers = spark.createDataFrame(
        [(1, 100, 1, dt.datetime(2024, 1, 1), Decimal("2.5"), Decimal(10)),
         (2, 100, 1, dt.datetime(2024, 1, 2), Decimal(5), Decimal(20))],
        "layer_id long, product_id long, location_id long, stock_date timestamp_ntz, qty decimal(18,6), "
        "hpp decimal(18,6)")
    erp = spark.createDataFrame([("TRPT24040000005",), ("TRGDV24040012",), ("TRPO24010000003",)], "trans_num string")
    return locs, prods, sups, layers, num.last_document_number(erp)


def test_transfer_documents_and_costed_deliveries(spark):
    locs, prods, _, layers, last = _masters(spark)
    good = [["T-1", "note", str(q)] for q in (3, 1, 2)] + [["C-1", None, "4"]] * 298
    rows = _form("a.xlsx", "transfer", ["2024-03-30", "NORA A", "NORA B", "NORA A - TOKO", "NORA B - TOKO"],
                 good, 7)
    rows += _form("b.xlsx", "transfer", ["2024-03-30", "NORA A", "NORA B", "NORA A - TOKO", "NORA B - TOKO"],
                  [["X-9", None, "1"]], 7)
    cells = spark.createDataFrame(rows, CELLS)
    split = sheet_split(cells)
    headers = po.transfer_headers(split, form_files(cells))
    ends = po.transfer_endpoints(headers, locs)
    rejects = po.transfer_rejects(split, headers, ends, prods)
    assert {r.file_path for r in rejects.collect()} == {"b.xlsx"}
    lines = split.filter("folder = 'transfer' AND section = 'line'").join(rejects, "file_path", "left_anti")
    orders = po.transfer_orders(lines, headers, ends, prods, last, dt.date(2024, 4, 1))
    got = orders.collect()
    assert len(got) == 301
    per_doc = sorted(orders.groupBy("pt_number").count().collect())
    assert [(r.pt_number, r["count"]) for r in per_doc] == [("TRPT24040000006", 300), ("TRPT24040000007", 1)]
    first = [r for r in got if r.sheet_row == 7][0]
    assert (first.origin_location_id, first.dest_location_id, first.notes, first.trans_date) == (
        1, -1, "ops01", dt.date(2024, 3, 30))
    deliveries = po.transfer_deliveries(orders, layers, last, dt.date(2024, 4, 1))
    d = {r.sheet_row: r for r in deliveries.collect()}
    assert {r.gdv_number for r in d.values()} == {"TRGDV24040013", "TRGDV24040014"}
    # whole units: layers 2@10 then 5@20; 3 units -> (20 + 1 * 20) / 3; 1 unit -> 10; 2 units -> 10
    assert abs(d[7].unit_cost - 40 / 3) < 1e-9 and d[8].unit_cost == 10.0 and d[9].unit_cost == 10.0
    assert d[10].unit_cost == 999.12 and d[7].received_qty == 0


def test_purchase_orders_number_by_month_and_reject_bad_files_alone(spark):
    locs, prods, sups, _, last = _masters(spark)
    rates = spark.createDataFrame([("USD", dt.date(2024, 1, 1), Decimal(15000))],
                                  "currency string, rate_date date, rate decimal(18,6)")
    rows = _form("p2.xlsx", "purchase_order", ["2024-01-20", "ud maju ", "NORA A", "11", "USD"],
                 [["T-1", "n", "2", "1000"], ["C-1", "n", "3", "500"]], 7)
    rows += _form("p1.xlsx", "purchase_order", ["2024-01-20", "UD MAJU", "NORA B", None, "IDR"],
                  [["T-1", "n", "1", "10"]], 7)
    rows += _form("p3.xlsx", "purchase_order", ["2024-01-05", "UD MAJU", "NORA B", "11", "IDR"],
                  [["T-1", "n", "x", "10"]], 7)
    rows += _form("p4.xlsx", "purchase_order", ["2024-01-05", "UD MAJU", "NORA B", "11", "IDR"],
                  [["T-1", "n", "1", "10"], ["T-1", "n", "1", "10"]], 7)
    split = sheet_split(spark.createDataFrame(rows, CELLS))
    rejects = po.po_rejects(split, prods, locs, sups)
    assert {(r.file_path, r.reason) for r in rejects.collect()} == {
        ("p3.xlsx", "not_a_number"), ("p4.xlsx", "duplicate_sku")}
    files = split.filter("folder = 'purchase_order' AND section = 'header'").select("file_path")
    accepted = files.join(rejects.select("file_path"), "file_path", "left_anti")
    pricing = po.po_line_pricing(split)
    heads = po.purchase_orders(accepted, split, rates, po.po_resolve(split, locs, sups, prods),
                               po.po_totals(pricing), last)
    got = {r.file_path: r for r in heads.collect()}
    assert set(got) == {"p1.xlsx", "p2.xlsx"}
    assert got["p1.xlsx"].po_number == "TRPO24010000004" and got["p2.xlsx"].po_number == "TRPO24010000005"
    assert got["p2.xlsx"].grand_total == Decimal("3885.000000") and got["p2.xlsx"].rate == Decimal("15000.000000")
    assert got["p1.xlsx"].rate == Decimal(1) and got["p1.xlsx"].branch_id == 11
