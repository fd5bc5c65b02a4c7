import pytest
from pyspark.sql import functions as F

from stockyard.operators import approx, catalog
from stockyard.sources.tables import Shop

AS_OF = "2026-07-01 00:00:00"


@pytest.fixture(scope="module")
def shop(spark, sf_dir):
    return Shop(spark, sf_dir)


def true_units(shop, days=30):
    sold = catalog.units_sold(shop.order_items, shop.shop_orders, AS_OF, days)
    sellable = catalog.sellable_products(shop.products).select(F.col("id").alias("product_id"))
    return {r.product_id: r.units for r in sold.join(sellable, "product_id").collect()}


@pytest.mark.parametrize("capacity,days", [(4000, 30), (5, 400)])
def test_hot_selling_approx_bounds(shop, capacity, days):
    truth = true_units(shop, days)
    n = sum(truth.values())
    k = 6
    est = {r.product_id: r.units_estimate for r in approx.units_estimates(
        shop.order_items, shop.shop_orders, shop.products, AS_OF, days, capacity).collect()}
    bound = n / (capacity + 1)
    for pid, units in truth.items():
        assert abs(est.get(pid, 0.0) - units) <= bound + 1e-9
    top = approx.hot_selling_approx(shop.order_items, shop.shop_orders, shop.products, AS_OF, days, k,
                                    capacity).orderBy("position").collect()
    assert [r.position for r in top] == list(range(1, k + 1))
    assert [r.units_estimate for r in top] == sorted((r.units_estimate for r in top), reverse=True)
    if capacity >= 1000:
        kth = sorted(truth.values(), reverse=True)[k - 1]
        must = {p for p, u in truth.items() if u > kth + 0.002 * n}
        assert must <= {r.id for r in top}
        for r in top:
            assert abs(r.units_estimate - truth.get(r.id, 0)) <= 0.001 * n


def test_distinct_buyers(shop):
    lines = catalog.qualifying_lines(shop.order_items, shop.shop_orders, AS_OF, 30, ["email"])
    exact = {r.product_id: r.n for r in lines.groupBy("product_id").agg(
        F.count_distinct("email").alias("n")).collect()}
    est = {r.product_id: r.buyers_estimate for r in approx.distinct_buyers_approx(
        shop.order_items, shop.shop_orders, AS_OF).collect()}
    assert set(est) == set(exact)
    for pid, n in exact.items():
        assert abs(est[pid] - n) <= (1 if n < 20 else 0.05 * n)


def test_buyers_of_small_products_take_no_fixed_buffer(shop):
    few = approx.distinct_buyers_approx(shop.order_items, shop.shop_orders, AS_OF)
    plan = few._jdf.queryExecution().executedPlan().toString()
    assert "hll_sketch_agg" in plan and "approx_count_distinct" not in plan
