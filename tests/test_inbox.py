"""An inbox of made-up files that build on each other, and the rule for files that add the same SKU."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from storeflow.operators.catalog import first_claims
from storeflow.plans import inbox
from storeflow.sources import sinks
from tests.test_imports import _form
from tests.test_repeated_runs import tables_with

CELLS = ("file_path string, folder string, submitted_by string, uploaded_at timestamp_ntz, sheet_row int, sheet_col int, "
         "cell_type string, value string")


def file(hour, path, folder, header, lines, by="Budi "):
    first = {"vendor": 2, "product": 2}.get(folder, 7)
    return [(p, f, who, t + dt.timedelta(hours=hour), *cell) for p, f, who, _, t, *cell in _form(path, folder, header, lines, first, by)]


def order(vendor, *skus):
    return ["2024-04-02", vendor, "NORA A", "11", "IDR"], [[sku, None, "2", "100"] for sku in skus]


def move(*skus):
    return ["2024-04-02", "NORA A", "NORA B", "NORA A - TOKO", "NORA B - TOKO"], [[sku, None, "1"] for sku in skus]


@pytest.fixture()
def tables(spark, tmp_path):
    tee, cap = [["TEE-9", "Tee", "1", "Tops", None]], [["CAP-9", "Cap", "1", "Tops", None]]
    rows = (file(1, "early.xlsx", "purchase_order", *order("CV Baru", "T-1"))
            + file(2, "vendors.xlsx", "vendor", [], [["cv baru"], ["\tUD Maju "], ["CV BARU"]])
            + file(3, "vendors-again.xlsx", "vendor", [], [["CV baru"]])
            + file(4, "bad-tee.xlsx", "product", [], tee + [["X", "x", "1", "nothing", None]])
            + file(5, "move-early.xlsx", "transfer", *move("T-1", "TEE-9"))
            + file(6, "tee.xlsx", "product", [], tee)
            + file(7, "tee-cap.xlsx", "product", [], tee + cap)
            + file(8, "cap.xlsx", "product", [], cap)
            + file(9, "late.xlsx", "purchase_order", *order("cv baru ", "T-1", "TEE-9"))
            + file(10, "move.xlsx", "transfer", *move(*["CAP-9"] * 301))
            + file(11, "stranger.xlsx", "vendor", [], [["PT Asing"]], by="nobody")
            + file(12, "notes.xlsx", "minutes", [], [["x"]]))
    frame = spark.createDataFrame
    return tables_with(spark, str(tmp_path), {
        "inbox_cells": frame(rows, CELLS),
        "app_users": frame([(2, "BUDI", 10), (3, "budi", 99)], "user_id long, user_name string, branch_id long"),
        "supplier_master": frame([(7, "UD MAJU", 1)], "supplier_id long, store_name string, flag_active int"),
        "product_master": frame([(100, "Tee", "T-1", None, 1, None, 1)],
                                "product_id long, product_name string, sku string, parent_ref string, category_id long, "
                                "category2_id long, flag_active int"),
        "category_master": frame([(3, "group", "TOPS", 1)], "category_id long, level string, category_name string, flag_active int"),
        "stock_locations": frame([(1, 10, "NORA A", "001", "NORA A - TOKO"), (2, 11, "NORA B", "001", "NORA B - TOKO")],
                                 "location_id long, branch_id long, branch_name string, location_code string, location_name string")})


def test_each_file_sees_what_earlier_ones_added(spark, tables, tmp_path):
    target = f"{tmp_path}/inbox"
    run = lambda: inbox.inbox_import(spark, tables, target, str(tmp_path)).collect()
    found = {r["file_path"]: (r["branch_id"], r["accepted"], r["lines"], r["documents"]) for r in run()}
    assert found == {
        "early.xlsx": (10, False, 0, 0), "vendors.xlsx": (10, True, 1, 0), "vendors-again.xlsx": (10, False, 0, 0),
        "bad-tee.xlsx": (10, False, 0, 0), "move-early.xlsx": (10, False, 0, 0), "tee.xlsx": (10, True, 1, 0),
        "tee-cap.xlsx": (10, False, 0, 0), "cap.xlsx": (10, True, 1, 0), "late.xlsx": (10, True, 2, 1),
        "move.xlsx": (10, True, 301, 2), "stranger.xlsx": (None, False, 0, 0)}
    reasons = {(r["file_path"], r["reason"]) for r in sinks.read_committed(spark, target, "rejected_files").collect()}
    assert {("early.xlsx", "unresolved"), ("move-early.xlsx", "unknown_sku"), ("tee-cap.xlsx", "sku_exists"),
            ("bad-tee.xlsx", "unknown_category"), ("stranger.xlsx", "unknown_user")} <= reasons
    assert run() == [], "a file is dealt with once"


def test_claims_equal_taking_files_one_by_one(spark):
    rng = random.Random(8)
    files = {turn: {rng.randint(1, 40) for _ in range(rng.randint(1, 4))} for turn in range(60)}
    taken, accepted = set(), set()
    for turn in sorted(files):
        if not files[turn] & taken:
            accepted.add(turn)
            taken |= files[turn]
    claims = spark.createDataFrame([(turn, key) for turn, keys in files.items() for key in keys], "turn int, key int")
    with sinks.stage_tables():
        assert {r["turn"] for r in first_claims(claims).collect()} == accepted
