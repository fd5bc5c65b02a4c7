import re

import pytest
from pyspark.sql import functions as F

from stockyard.operators import catalog
from stockyard.operators.integrity import apply_defaults
from stockyard.operators.sql import load
from stockyard.sources.tables import Shop, empty
from tests.compare import assert_same, duck

AS_OF = "2026-07-01 00:00:00"
AS_OF_SQL = f"TIMESTAMPTZ '{AS_OF}+00'"


@pytest.fixture(scope="module")
def shop(spark, sf_dir):
    return Shop(spark, sf_dir)


@pytest.fixture(scope="module")
def con(sf_dir):
    return duck(sf_dir)


def cards(shop):
    return catalog.product_cards(*card_tables(shop))


def card_tables(shop):
    return shop.products, shop.product_variants, shop.image_entities, shop.images


def test_sellable(shop, con):
    assert_same(catalog.sellable_summary(shop.products), con, load("sellable_products"))


def test_variant_counts(shop, con):
    assert_same(catalog.variant_counts(shop.product_variants), con, load("variant_counts"))


def test_primary_image(shop, con):
    assert_same(catalog.primary_image(shop.image_entities, shop.images), con, load("primary_image"))


def test_variants_with_image(shop, con):
    df = catalog.variants_with_image(shop.product_variants, shop.image_entities, shop.images)
    assert_same(df, con, load("variants_with_image"))


def test_units_sold(shop, con):
    df = catalog.units_sold(shop.order_items, shop.shop_orders, AS_OF, 30)
    assert_same(df, con, load("units_sold", as_of=AS_OF_SQL, days=30))
    assert df.count() > 0


def test_hot_selling(shop, con):
    sales = catalog.units_sold(shop.order_items, shop.shop_orders, AS_OF, 30)
    df = catalog.hot_selling(*card_tables(shop), sales, 6)
    assert_same(df, con, load("hot_selling", as_of=AS_OF_SQL, days=30, k=6))
    assert [r.position for r in df.orderBy("position").collect()] == [1, 2, 3, 4, 5, 6]


@pytest.mark.parametrize("page,per_page", [(1, 15), (3, 7), (1000, 100)])
def test_list_products(shop, con, page, per_page):
    df = catalog.list_products(*card_tables(shop), page, per_page)
    assert_same(df, con, load("list_products", page=page, per_page=per_page))


def test_list_products_rejects_bad_paging(shop):
    with pytest.raises(ValueError):
        catalog.list_products(*card_tables(shop), 0, 15)
    with pytest.raises(ValueError):
        catalog.list_products(*card_tables(shop), 1, 101)


def test_gallery(shop, con):
    assert_same(catalog.product_gallery(shop.image_entities, shop.images), con, load("product_gallery"))


def test_list_variants(shop, con):
    vi = catalog.variants_with_image(shop.product_variants, shop.image_entities, shop.images)
    assert_same(catalog.list_variants(shop.products, vi), con, load("list_variants"))


def test_list_variants_unknown_uuid_is_empty(spark, shop):
    vi = catalog.variants_with_image(shop.product_variants, shop.image_entities, shop.images)
    ids = spark.createDataFrame([("no-such-id",)], "uuid string")
    assert catalog.list_variants(shop.products, vi, ids).count() == 0


def test_hot_selling_ties_and_fill(spark):
    import datetime as dt
    base = dt.datetime(2025, 1, 1)
    rows = [(i, f"s{i}", base + dt.timedelta(days=d), True)
            for i, d in [(1, 1), (2, 5), (3, 5), (4, 9), (5, 2), (6, 0), (7, 3)]]
    products = apply_defaults(spark.createDataFrame(
        rows, "id long, sku string, created_at timestamp, ready_for_sale boolean"), "products", base)
    tables = products, *(empty(spark, t) for t in ("product_variants", "image_entities", "images"))
    sales = spark.createDataFrame([(1, 10), (2, 10), (3, 10), (5, -2), (99, 50)], "product_id long, units long")
    got = [(r.position, r.id, r.units) for r in catalog.hot_selling(*tables, sales, 6).orderBy("position").collect()]
    assert got == [(1, 2, 10), (2, 3, 10), (3, 1, 10), (4, 4, 0), (5, 7, 0), (6, 6, 0)]
    assert catalog.hot_selling(*tables, sales, 20).count() == 7


def test_products_bought_together_take_more_tasks_for_more_pairs(spark, monkeypatch):
    monkeypatch.setattr(catalog, "PAIRS_PER_TASK", 100)
    items = spark.createDataFrame([(o, p, 1) for o in range(10) for p in range(10)],
                                  "order_id long, product_id long, quantity int")
    orders = spark.createDataFrame([(o, "paid") for o in range(10)], "id long, status string")
    products = spark.createDataFrame([(p, True) for p in range(10)], "id long, ready_for_sale boolean")
    found = catalog.bought_together(items, orders, products, k=2)
    plan = found._jdf.queryExecution().executedPlan().toString()  # 10 orders of 45 pairs each
    assert re.search(r"hashpartitioning\(_low#\d+L, _high#\d+L, 5\)", plan)
    assert {tuple(r) for r in found.where("product_id < 2").collect()} == {
        (0, 1, 1, 10), (0, 2, 2, 10), (1, 1, 0, 10), (1, 2, 2, 10)}
