"""FIFO unit cost on hand-traced layer sets, both variants."""

import datetime as dt
from decimal import Decimal

import pytest

from storeflow.operators.inventory import fifo_unit_cost

# (case, layers as (qty, cost) oldest first, demand, sales cost, transfer cost)
CASES = [
    ("first layer covers", [(10, 100), (5, 200)], 3, 100.0, 100.0),
    ("spans layers", [(7, 1000), (5, 2000)], 10, 1300.0, 1300.0),
    ("exact total", [(2, 100), (3, 200)], 5, 160.0, 160.0),
    ("too little", [(2, 100), (3, 200)], 6, 999.12, 999.12),
    ("no layers", [], 1, 999.12, 999.12),
    ("empty layer", [(0, 50), (4, 80)], 4, 80.0, 80.0),
    ("return", [(5, 100)], -1, 100.0, 100.0),
    ("negative layer", [(-2, 100), (10, 200)], 3, 800 / 3, 800 / 3),
    ("truncated test", [("2.2", 100), (5, 200)], "2.7", 100.0, 100.0),
    ("variants differ", [("1.5", 100), (5, 200)], 3, 150.0, 500 / 3),
    ("null qty and cost", [(None, 100), (3, None), (4, 10)], 2, 0.0, 0.0),
]


def _frames(spark):
    layers, demands = [], []
    base = dt.datetime(2024, 1, 1)
    lid = 0
    for pid, (_, lay, n, _, _) in enumerate(CASES, start=1):
        for i, (q, c) in enumerate(lay):
            lid += 1
            layers.append((lid, pid, 7, base + dt.timedelta(days=i),
                           None if q is None else Decimal(str(q)), None if c is None else Decimal(str(c))))
        demands.append((pid, 7, Decimal(str(n))))
    lay_df = spark.createDataFrame(layers, "layer_id long, product_id long, location_id long, "
                                           "stock_date timestamp_ntz, qty decimal(18,6), hpp decimal(18,6)")
    dem_df = spark.createDataFrame(demands, "product_id long, location_id long, qty decimal(18,6)")
    return dem_df, lay_df


@pytest.mark.parametrize("variant,col", [("sales", 3), ("transfer", 4)])
def test_hand_traced_cases(spark, variant, col):
    dem, lay = _frames(spark)
    got = {r.product_id: r.unit_cost for r in fifo_unit_cost(dem, lay, variant).collect()}
    for pid, case in enumerate(CASES, start=1):
        assert got[pid] == pytest.approx(case[col], abs=1e-6), case[0]


def test_same_timestamp_ties_break_on_layer_id(spark):
    t = dt.datetime(2024, 1, 1)
    lay = spark.createDataFrame([(2, 1, 1, t, Decimal(5), Decimal(200)), (1, 1, 1, t, Decimal(5), Decimal(100))],
                                "layer_id long, product_id long, location_id long, stock_date timestamp_ntz, "
                                "qty decimal(18,6), hpp decimal(18,6)")
    dem = spark.createDataFrame([(1, 1, Decimal(3))], "product_id long, location_id long, qty decimal(18,6)")
    assert fifo_unit_cost(dem, lay).first().unit_cost == pytest.approx(100.0)


def test_many_demands_share_layers_without_depletion(spark):
    t = dt.datetime(2024, 1, 1)
    lay = spark.createDataFrame([(1, 1, 1, t, Decimal(2), Decimal(10)),
                                 (2, 1, 1, t + dt.timedelta(days=1), Decimal(2), Decimal(20))],
                                "layer_id long, product_id long, location_id long, stock_date timestamp_ntz, "
                                "qty decimal(18,6), hpp decimal(18,6)")
    dem = spark.createDataFrame([(1, 1, Decimal(n)) for n in (1, 2, 3, 4, 5, 2)],
                                "product_id long, location_id long, qty decimal(18,6)")
    got = sorted((float(r.qty), r.unit_cost) for r in fifo_unit_cost(dem, lay).collect())
    assert got == [(1.0, 10.0), (2.0, 10.0), (2.0, 10.0), (3.0, pytest.approx(40 / 3)), (4.0, 15.0), (5.0, 999.12)]


def test_layers_spread_over_many_hours_match_single_pass(spark):
    """Layers of one key over many hours (and several in one hour) give the
    same costs as a direct first-stop search in Python."""
    import random

    rnd = random.Random(7)
    base = dt.datetime(2024, 1, 1)
    layers, lid = [], 0
    for h in range(40):
        for _ in range(rnd.randint(1, 3)):
            lid += 1
            q = Decimal(rnd.choice(["-2", "0", "1.5", "3", "4", "7.25", "10"]))
            layers.append((lid, 1, 1, base + dt.timedelta(hours=h, minutes=rnd.randint(0, 59)), q,
                           Decimal(rnd.randint(1, 500))))
    demands = [Decimal(x) for x in ["-1", "0", "0.5", "1", "3", "7.5", "20", "40.25", "100", "1000"]]

    def brute(n, transfer):
        rows = sorted(layers, key=lambda r: (r[3], r[0]))
        qb = cb = Decimal(0)
        nn = Decimal(int(n)) if transfer else n
        for _, _, _, _, q, c in rows:
            q = Decimal(int(q)) if transfer else q
            if int(q) >= int(nn - qb):
                if qb == 0 and q >= nn:
                    return float(c)
                return float((cb + (nn - qb) * c) / nn) if nn > 0 else 999.12
            qb += q
            cb += q * c
        return 999.12

    lay = spark.createDataFrame(layers, "layer_id long, product_id long, location_id long, "
                                        "stock_date timestamp_ntz, qty decimal(18,6), hpp decimal(18,6)")
    dem = spark.createDataFrame([(1, 1, n) for n in demands], "product_id long, location_id long, qty decimal(18,6)")
    for variant in ("sales", "transfer"):
        got = {r.qty: r.unit_cost for r in fifo_unit_cost(dem, lay, variant).collect()}
        for n in demands:
            assert got[n] == pytest.approx(brute(n, variant == "transfer"), rel=1e-9), (variant, n)


def test_one_key_with_many_layers_at_one_time_spans_chunks(spark):
    """Hundreds of layers of one product at one timestamp are split over
    several chunks and still give the direct search's costs."""
    from storeflow.operators.inventory import fifo_layers

    t = dt.datetime(2024, 1, 1)
    layers = [(i, 1, 1, t, Decimal(i % 7 - 1), Decimal(100 + i)) for i in range(1, 401)]
    lay = spark.createDataFrame(layers, "layer_id long, product_id long, location_id long, "
                                        "stock_date timestamp_ntz, qty decimal(18,6), hpp decimal(18,6)")
    assert fifo_layers(lay).select("_chunk").distinct().count() > 1
    demands = [Decimal(x) for x in ("1", "10", "100", "500", "1000", "2000")]
    dem = spark.createDataFrame([(1, 1, n) for n in demands], "product_id long, location_id long, qty decimal(18,6)")
    got = {r.qty: r.unit_cost for r in fifo_unit_cost(dem, lay).collect()}
    for n in demands:
        qb = cb = Decimal(0)
        want = 999.12
        for _, _, _, _, q, c in layers:
            if int(q) >= int(n - qb):
                want = float(c) if qb == 0 and q >= n else float((cb + (n - qb) * c) / n)
                break
            qb += q
            cb += q * c
        assert got[n] == pytest.approx(want, rel=1e-9), n
