"""Units matched in order, baskets, promotion results and the daily run, against plain loops and hand-worked rows."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

from storeflow.operators import matching, promotions

CARD = ("card_id long, product_id long, location_id long, trans_date timestamp_ntz, trans_type string, in_qty decimal(18,6), "
        "out_qty decimal(18,6), hpp decimal(18,6)")


def movements(n=2500, seed=5):
    """Made-up movements, most of them of one busy product."""
    rng = random.Random(seed)
    return [(i, 1 if rng.random() < 0.8 else rng.randint(2, 9), rng.randint(1, 6), dt.datetime(2024, 1, 1) + dt.timedelta(hours=rng.randint(0, 24 * 90)),
             rng.choice(["SALE", "ADJ"]), *((Decimal(rng.randint(0, 40)) / 4, Decimal(0)) if rng.random() < 0.5 else (Decimal(0), Decimal(rng.randint(0, 38)) / 4)),
             None if i % 7 == 0 else Decimal(rng.randint(4, 99)) / 4) for i in range(n)]


def used_up(rows):
    """Cost of each issue when receipts are used up one by one."""
    out = {}
    for key in {r[1:3] for r in rows}:
        own = sorted((r for r in rows if r[1:3] == key), key=lambda r: (r[3], r[0]))
        left = [[r[5] - r[6], r[7] or 0] for r in own if r[5] > r[6]]
        for r in (r for r in own if r[6] > r[5]):
            qty, covered, cost = r[6] - r[5], Decimal(0), Decimal(0)
            while covered < qty and left:
                taken = min(left[0][0], qty - covered)
                covered, cost, left[0][0] = covered + taken, cost + taken * left[0][1], left[0][0] - taken
                if not left[0][0]:
                    left.pop(0)
            out[r[0]] = (qty, covered, cost if covered == qty else Decimal("999.12") * qty)
    return out


def test_issue_costs_equal_using_up_receipts_one_by_one(spark):
    day = lambda d: dt.datetime(2024, 2, d)
    one = [(9000 + i, 70, 1, day(i + 1), "SALE", Decimal(a), Decimal(b), Decimal(c))
           for i, (a, b, c) in enumerate([(0, 8, 1), (10, 0, 100), (0, 4, 1), (5, 0, 200), (0, 6, 1)])]
    rows = movements() + one + [(9100, 71, 1, day(1), "ADJ", Decimal(0), Decimal(2), None), (9101, 72, 1, day(1), "GRN", Decimal(3), Decimal(0), None)]
    found = {r["card_id"]: (r["qty"], r["covered"], r["cost"]) for r in matching.issue_costs(spark.createDataFrame(rows, CARD), 999.12).collect()}
    assert found == used_up(rows)
    assert [found[i][1:] for i in (9000, 9002, 9004)] == [(8, 800), (4, 600), (3, Decimal("5994.72"))]
    assert matching.issue_costs(spark.createDataFrame([], CARD), 999.12).count() == 0


def test_restocking_serves_the_largest_need_first(spark):
    rows = movements()
    places = [(1, "NORA A", "001"), (2, "Nora a", "002"), (3, "NORA B", "001"), (4, "NORA B", "002"), (5, "OTHER", "002"), (6, None, "001")]
    locations = spark.createDataFrame(places, "location_id long, branch_name string, location_code string")
    want = {}
    for product in {r[1] for r in rows}:
        stock = {p: max(sum(r[5] - r[6] for r in rows if r[1:3] == (product, p)), 0) for p in range(1, 7)}
        sold = {p: sum(r[6] for r in rows if r[1:3] == (product, p) and r[4] == "SALE" and r[3] >= dt.datetime(2024, 3, 4)) for p in (1, 3)}
        need = {p: -((stock[p] - sold[p]) // 1) if (stock[p] - sold[p]) % 1 == 0 else int(sold[p] - stock[p]) + 1 for p in sold if sold[p] > stock[p]}
        rooms = {p: int(stock[p]) for p in (2, 4)}
        for shop in sorted(need, key=lambda p: (-need[p], p)):
            for room in (2, 4):
                sent = min(need[shop], rooms[room])
                need[shop], rooms[room] = need[shop] - sent, rooms[room] - sent
                if sent:
                    want[(product, room, shop)] = sent
    found = matching.shop_replenishment(spark.createDataFrame(rows, CARD), locations, "nora", "2024-03-31", 28).collect()
    assert want and {tuple(r)[:3]: r["qty"] for r in found} == want


def test_promotions_cover_their_outlets_hours_and_triggers(spark):
    header = "file_path string, sheet_row int, sku string, outlets array<string>, trigger_sku string, weekdays array<string>, " \
             "ranges array<struct<start:string,end:string>>, start_date string, end_date string"
    noon, bad = [("12:00", "12:59")], [("noon", "13:00")]
    dates = ("03/02/2024", "03/03/2024")  # a Saturday and a Sunday
    promos = [("f", 1, "x", [], "", ["Monday"], [], *dates), ("f", 2, "X ", ["nora a"], "", [], [], *dates), ("f", 3, "x", [], "t", [], [], *dates),
              ("f", 4, "x", [], "", [], noon, *dates), ("f", 5, "x", [], "", ["Sunday"], noon, *dates), ("f", 6, "x", [], "", [], bad, *dates),
              ("f", 7, "x", [], "", [], [], None, None), ("f", 8, "x", [], "", [], [], *dates[::-1]), ("f", 9, "y", [], "", [], [], *dates)]
    at = lambda day, *time: dt.datetime(2024, *day, *time)
    sold = [("1", "X", "NORA A", at((3, 2), 12, 59, 59), 1), ("1", "T", "NORA A", at((3, 2), 12, 59, 59), 1), ("2", "x", "NORA B", at((3, 3), 23, 59), 10),
            ("3", "x", "NORA B", at((2, 29), 12), 100), ("4", "x", "NORA A", at((3, 1), 0), 1000), ("5", "x", "NORA A", at((2, 28), 23, 59), 5), ("6", "x", "NORA A", at((3, 4), 0), 5)]
    staged = spark.createDataFrame([(*r, r[-1] * 2) for r in sold], "order_id string, sku string, outlet_name string, order_date timestamp_ntz, quantity int, subtotal_detail int")
    found = {r["sheet_row"]: (r["qty"], r["qty_before"]) for r in promotions.promotion_results(spark.createDataFrame(promos, header), staged).collect()}
    assert found == {1: (11, 1100), 2: (1, 1000), 3: (1, 0), 4: (1, 100), 5: (0, 0), 6: (0, 0), 7: (0, 0), 8: (0, 0), 9: (0, 0)}
