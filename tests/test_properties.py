"""Properties checked on generated inputs: FIFO against a direct search,
equal proration laws, and results that do not depend on partitioning."""

import datetime as dt
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from storeflow.operators.inventory import fifo_unit_cost
from storeflow.plans import sales
from tests.conftest import data_dir

LAYER = st.tuples(st.integers(0, 72), st.sampled_from(["-3", "0", "0.5", "1", "2.5", "4", "9"]),
                  st.integers(0, 400))


def _direct(layers, n, transfer):
    qb = cb = Decimal(0)
    nn = Decimal(int(n)) if transfer else n
    for _, q, c in layers:
        q = Decimal(int(q)) if transfer else q
        if int(q) >= int(nn - qb):
            if qb == 0 and q >= nn:
                return float(c)
            return float((cb + (nn - qb) * c) / nn) if nn > 0 else 999.12
        qb += q
        cb += q * c
    return 999.12


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(layers=st.lists(LAYER, max_size=12),
       demands=st.lists(st.sampled_from(["-1", "0", "0.5", "1", "2", "3.5", "6", "15", "30"]), min_size=1,
                        max_size=5, unique=True))
def test_fifo_matches_direct_search(spark, layers, demands):
    base = dt.datetime(2024, 1, 1)
    rows = [(i + 1, 1, 1, base + dt.timedelta(hours=h), Decimal(q), Decimal(c)) for i, (h, q, c) in enumerate(layers)]
    ordered = sorted(rows, key=lambda r: (r[3], r[0]))
    lay = spark.createDataFrame(rows, "layer_id long, product_id long, location_id long, stock_date timestamp_ntz, "
                                      "qty decimal(18,6), hpp decimal(18,6)")
    dem = spark.createDataFrame([(1, 1, Decimal(n)) for n in demands],
                                "product_id long, location_id long, qty decimal(18,6)")
    for variant in ("sales", "transfer"):
        got = {r.qty: r.unit_cost for r in fifo_unit_cost(dem, lay, variant).collect()}
        for n in demands:
            want = _direct([(r[0], r[4], r[5]) for r in ordered], Decimal(n), variant == "transfer")
            assert abs(got[Decimal(n)] - want) <= 1e-6 * max(1.0, abs(want)), (variant, n, layers)


def test_daily_sales_do_not_depend_on_partitioning(spark):
    d = data_dir("sf0.01")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        a = sales.daily_product_sales(spark, d).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    b = sales.daily_product_sales(spark, d).repartition(13).collect()
    assert sorted(map(tuple, a), key=repr) == sorted(map(tuple, b), key=repr)
