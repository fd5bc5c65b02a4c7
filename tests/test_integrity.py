import re

import pytest
from pyspark.sql import functions as F

from stockyard.operators import deletion, integrity
from stockyard.operators.sql import load
from stockyard.sources.tables import Shop
from tests.compare import assert_same, duck

SHOP_TABLES = ["products", "product_variants", "images", "image_entities", "shop_orders",
               "order_items", "users"]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    import os
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


@pytest.fixture(scope="module")
def tables(spark, folder):
    shop = Shop(spark, folder)
    return {t: getattr(shop, t) for t in SHOP_TABLES}


def test_constraints(tables, folder):
    assert_same(integrity.check_constraints(tables), duck(folder), load("check_constraints", provider="idp"))


def test_unique(tables, folder):
    assert_same(integrity.check_unique(tables), duck(folder), load("check_unique"))


def test_references(tables, folder):
    df = integrity.check_references(tables)
    assert_same(df, duck(folder), load("check_references"))


def test_totals(tables, folder):
    assert_same(integrity.line_totals(tables["order_items"]), duck(folder), load("line_totals"))
    assert_same(integrity.grand_totals(tables["shop_orders"]), duck(folder), load("grand_totals"))


def test_cascade(tables, folder):
    p = tables["products"]
    df = deletion.delete_rows(tables, "products", p.filter(~F.col("ready_for_sale")).select("id"))
    assert_same(df, duck(folder), load("cascade_delete"))


def test_summary_counts_detail_rows(tables):
    c, u, r = (integrity.check_constraints(tables), integrity.check_unique(tables),
               integrity.check_references(tables))
    summary = {(x.table_name, x.rule): x.violations for x in integrity.integrity_summary(c, u, r).collect()}
    assert sum(summary.values()) == c.count() + u.count() + r.count()


def test_defaults_fill_only_omitted(spark):
    df = spark.createDataFrame([("S1", "n", None)], "sku string, name string, short_desc string")
    row = integrity.apply_defaults(df, "products", "2026-07-01 00:00:00").first()
    assert row.stock_count == 0 and row.specs == "[]" and row.ready_for_sale is False
    assert row.short_desc is None
    assert re.fullmatch("[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}", row.uuid)
    assert str(row.created_at) == "2026-07-01 00:00:00"


def test_defaults_other_tables(spark):
    from decimal import Decimal
    orders = spark.createDataFrame([(1, 10, Decimal("5.00"), "a@b.co")],
                                   "id long, order_number long, subtotal decimal(12,2), email string")
    o = integrity.apply_defaults(orders, "shop_orders", "2026-07-01 00:00:00").first()
    assert (o.status, o.currency, o.discount_total, o.shipping_total, o.tax_total) == (
        "pending_payment", "TWD", Decimal("0.00"), Decimal("0.00"), Decimal("0.00"))
    links = spark.createDataFrame([(1, 5, 9)], "id long, entity_id long, image_id long")
    link = integrity.apply_defaults(links, "image_entities", "2026-07-01 00:00:00").first()
    assert (link.is_primary, link.sort_order, link.entity_type, link.alt_text) == (False, 0, "product", None)
    variants = spark.createDataFrame([(1, 2, "v", "S-1")], "id long, product_id long, name string, sku string")
    v = integrity.apply_defaults(variants, "product_variants", "2026-07-01 00:00:00").first()
    assert (v.stock_count, v.reserved_count, v.price, v.uuid) == (0, 0, Decimal("0.00"), None)


def test_constraint_edge_cases(spark):
    import datetime as dt
    from decimal import Decimal
    from stockyard import schemas
    t0 = dt.datetime(2025, 1, 1)
    z = Decimal("0.00")
    # Made-up order rows with malformed emails and legacy status spellings.
    orders = spark.createDataFrame(
        [(1, 1, "paid", "TWD", z, z, z, z, "a@b.co", t0, t0),
         (2, 2, "Paid", "TWD", z, z, z, z, "a@b.co\n", t0, t0),
         (3, 3, " shipped", "TWD", z, z, z, z, "a@@b.co", t0, t0),
         (4, 4, "cancelled", "TWD", z, z, z, z, "ab.co", t0, t0),
         (5, 5, "delivered", "TWD", z, z, z, z, "a@b.", t0, t0)], schemas.SHOP_ORDERS)
    got = {(r.id, r.rule) for r in integrity.constraint_violations(orders, "shop_orders").collect()}
    assert got == {(2, "enum:status"), (3, "enum:status"), (3, "orders_email_check"),
                   (4, "enum:status"), (4, "orders_email_check"), (5, "orders_email_check")}
    products = spark.createDataFrame(
        [(1, "u", "S", "🍵" * 255, Decimal("-1.00"), None, None, 0, None, True, None, 0, None, None, t0, t0),
         (2, "u2", "S2", "🍵" * 256, z, Decimal("-2.00"), "c" * 101, -1, None, True, None, -3, None, None, t0, t0)],
        schemas.PRODUCTS)
    got = {(r.id, r.rule) for r in integrity.constraint_violations(products, "products").collect()}
    assert got == {(1, "products_price_check"), (2, "length:name"), (2, "products_original_price_check"),
                   (2, "length:category"), (2, "products_stock_count_check"), (2, "products_reserved_count_check")}
