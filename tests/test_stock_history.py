"""Stock that was received long ago, closed months and running totals, against plain loops."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

from pyspark.sql import functions as F

from storeflow.operators import inventory as inv
from storeflow.plans import inventory
from tests.test_repeated_runs import tables_with

CARD = "card_id long, product_id long, location_id long, trans_date timestamp_ntz, in_qty decimal(18,6), out_qty decimal(18,6), hpp decimal(18,6)"


def movements(n=3000, seed=4):
    """Made-up movements, most of them of one busy product."""
    rng, day = random.Random(seed), dt.datetime(2024, 1, 1)
    number = lambda low, high: Decimal(rng.randint(low, high)) / 4
    return [(i, 1 if rng.random() < 0.8 else rng.randint(2, 9), rng.randint(1, 2), day + dt.timedelta(hours=rng.randint(0, 24 * 95)),
             number(-4, 40) if i % 2 else Decimal(0), Decimal(0) if i % 2 else number(-2, 38), None if i % 7 == 0 else number(4, 99))
            for i in rng.sample(range(n), n)]


def left_over(rows, as_of):
    """The receipts left when issues use them up one by one."""
    rows = [r for r in rows if r[3].date() <= as_of]
    out = {}
    for key in {r[1:3] for r in rows}:
        own = sorted((r for r in rows if r[1:3] == key), key=lambda r: (r[3], r[0]))
        issued = max(sum(r[5] - min(r[4], 0) for r in own), 0)
        for card, _, _, when, quantity, _, cost in own:
            used = min(max(quantity, 0), issued)
            issued -= used
            if quantity - used > 0 and quantity > 0:
                out[card] = (quantity - used, (as_of - when.date()).days, None if cost is None else (quantity - used) * cost)
    return out


def test_ageing_equals_using_up_receipts_one_by_one(spark):
    rows = movements() + [(9001, 50, 1, dt.datetime(2024, 1, 2), Decimal(10), Decimal(0), Decimal(1)),
                          (9002, 50, 1, dt.datetime(2024, 1, 3), Decimal(5), Decimal(12), Decimal(1)),
                          (9003, 50, 1, dt.datetime(2024, 1, 4), Decimal(8), Decimal(0), Decimal(1)),
                          (9004, 51, 1, dt.datetime(2024, 3, 31, 23), Decimal(1), Decimal(0), None),
                          (9005, 51, 1, dt.datetime(2024, 4, 1), Decimal(1), Decimal(9), None)]
    found = inv.stock_ageing(spark.createDataFrame(rows, CARD), "2024-03-31").collect()
    assert {r["card_id"]: (r["remaining"], r["age_days"], r["value"]) for r in found} == left_over(rows, dt.date(2024, 3, 31))
    assert {r["card_id"]: r["remaining"] for r in found if r["product_id"] == 50} == {9002: 3, 9003: 8}


def test_stock_on_hand_reads_only_movements_after_the_last_closing(spark, tmp_path):
    early, late = movements(), movements(500, 9)
    # Entered after the closing, some with dates that lie before it.
    late = [(10_000 + card, *rest) for card, *rest in late]
    (tmp_path / "before").mkdir()
    (tmp_path / "after").mkdir()
    frame = lambda rows: spark.createDataFrame(rows, CARD)
    before = tables_with(spark, str(tmp_path / "before"), {"stock_card": frame(early)})
    after = tables_with(spark, str(tmp_path / "after"), {"stock_card": frame(early + late)})
    closings = str(tmp_path / "closings")
    months = ["2024-01-31", "2024-02-29"]
    closed = {(str(r["closed_on"]), r["product_id"], r["location_id"]): r["on_hand"]
              for r in inventory.stock_closing(spark, before, months, closings).collect()}
    for month in months:
        limit = dt.date.fromisoformat(month)
        for key in {r[1:3] for r in early if r[3].date() <= limit}:
            assert closed[(month, *key)] == sum(r[4] - r[5] for r in early if r[1:3] == key and r[3].date() <= limit)
    whole, quick = (inventory.stock_on_hand(spark, after, d) for d in (None, closings))
    assert whole.exceptAll(quick).count() == 0 and quick.exceptAll(whole).count() == 0
    last = inventory._last_closing(spark, closings)
    read = inv.movements_since(frame(early + late), last).count()
    assert read == sum(r[3] >= dt.datetime(2024, 3, 1) for r in early) + len(late)


def test_running_totals_do_not_depend_on_partitions(spark):
    rows = spark.range(5000).select((F.col("id") % 7 > 0).cast("int").alias("k"), "id", F.lit(1).alias("n"))
    found = inv.running_totals(rows.repartition(5), ["k"], ["id"], "n", "before", spark.createDataFrame([(0, -10)], "k int, n int"))
    for k, start in ((0, -10), (1, 0)):
        assert [int(r["before"]) for r in found.filter(F.col("k") == k).orderBy("id").collect()] == \
            list(range(start, start + found.filter(F.col("k") == k).count()))
