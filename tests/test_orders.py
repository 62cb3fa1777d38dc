"""Landed order pages: parsing, cleaning, proration and ingest reruns."""

import datetime as dt
import json
from decimal import Decimal

from pyspark.sql import functions as F
from storeflow.plans import orders as plans
from tests.conftest import data_dir

LANDING = ("landing_id long, endpoint string, window_start timestamp_ntz, window_end timestamp_ntz, page_no int, "
           "landed_at timestamp_ntz, http_status int, body string")


def _order(oid, lines, tx=None, **extra):
    o = {"order_id": oid, "order_reference": "R", "order_date": "2024-01-05T10:00:00",
         "modified_at": "2024-01-05T11:00:00", "outlet_id": "o", "outlet_name": "NORA X", "outlet_code": "S1",
         "total_order_amount": 10, "subtotal": 10, "discount_percentage": None, "total_bonus": None,
         "order_details": lines}
    if tx is not None:
        o["transactions"] = tx
    o.update(extra)
    return o


def _line(did, price, qty=1):
    return {"order_detail_id": did, "product_id": "p", "product_name": "n", "sku": "S", "quantity": qty,
            "base_price": price, "total_order_amount": price, "subtotal": price, "discount_amount": 0,
            "discount_order_amount": 0, "discount_percentage": None, "tax_percentage": 11, "tax_amount": 1}


def _landings(spark):
    t = dt.datetime(2024, 1, 5, 12)
    # made-up order pages for the test, including a truncated body and an error body
    page1 = {"has_next_item": False, "orders": [
        _order("A", [_line("a1", 100), _line("a2", 50), _line("a3", 1)],
               [{"gateway": "points", "amount": 100}, {"gateway": "Points", "amount": 7},
                {"gateway": "voucher", "amount": 10}, {"gateway": "voucher", "amount": None}],
               customer_id="", customer_first_name="O'Neil"),
        _order("B", None, [{"gateway": "points", "amount": 5}]),
        _order("C", [_line("c1", 1)], [{"gateway": "points", "amount": 9}]),
    ]}
    page2 = {"has_next_item": False, "orders": [_order("A", [_line("a1", 100, 3)])]}
    rows = [(1, "orders", None, None, 0, t, 200, json.dumps(page1)),
            (2, "orders", None, None, 0, t + dt.timedelta(hours=1), 200, json.dumps(page2)),
            (3, "orders", None, None, 0, t, 200, json.dumps(page1)[:50]),
            (4, "orders", None, None, 0, t, 429, '{"error": "rate limited"}')]
    return spark.createDataFrame(rows, LANDING)


def test_ingest_rerun_appends_nothing(spark, out_dir):
    d = data_dir("sf0.001")
    first = plans.order_ingest(spark, d, staging_dir=f"{out_dir}/staging", output_dir=out_dir)
    n1 = first.count()
    again = plans.order_ingest(spark, d, staging_dir=f"{out_dir}/staging", output_dir=out_dir)
    assert n1 > 0 and again.count() == 0
    new_ids = plans.new_orders(spark, d).select("order_id")
    assert first.select("order_id").distinct().join(new_ids, "order_id", "left_anti").count() == 0
    keys = first.groupBy("order_id", "order_detail_id").count().filter(F.col("count") > 1)
    assert keys.count() == 0
