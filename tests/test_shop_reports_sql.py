"""Deletes, pair counts, catalog comparison and open drafts compared with DuckDB statements."""

import os

import pytest
from pyspark.sql import functions as F

from stockyard.operators import feeds
from stockyard.operators.comparison import compare_catalogs
from stockyard.operators.sql import load
from stockyard.plans import jobs
from stockyard.sources.tables import Shop
from tests.compare import assert_same, duck

ORDERS = "(SELECT max(created_at) FROM shop_orders)"
CASES = {
    "delete_orders": {}, "delete_images": {}, "bought_together": {"k": 6}, "daily_sales": {}, "customer_retention": {},
    "sync_users": {"provider": "idp"}, "link_customers": {"provider": "idp"},
    "restock_report": {"as_of": ORDERS, "days": 30}, "compare_catalogs": {},
    "open_sessions": {"as_of": "(SELECT max(received_at) FROM draft_events)"},
}


def test_no_remaining_row_points_at_a_deleted_one(spark, sf_dir, scratch_dir):
    jobs.delete_orders(spark, sf_dir, out_dir=f"{scratch_dir}/orders")
    jobs.delete_images(spark, sf_dir, out_dir=f"{scratch_dir}/images")
    for folder, parent, child, column in [("orders", "shop_orders", "order_items", "order_id"),
                                          ("images", "images", "image_entities", "image_id")]:
        gone = spark.read.parquet(f"{scratch_dir}/{folder}/outcomes").where(f"table_name = '{parent}'")
        rest = spark.read.parquet(f"{scratch_dir}/{folder}/{child}.parquet")
        assert gone.count() > 0 and rest.count() > 0
        assert rest.join(gone, rest[column] == gone["id"], "left_semi").count() == 0
        before = spark.read.parquet(f"{sf_dir}/{parent}.parquet").count()
        assert spark.read.parquet(f"{scratch_dir}/{folder}/{parent}.parquet").count() == before - gone.count()


def test_named_ids_and_unknown_ones(spark, sf_dir):
    order = spark.read.parquet(f"{sf_dir}/order_items.parquet").first().order_id
    rows = jobs.delete_orders(spark, sf_dir, [order, order, None, -5]).collect()
    assert ("shop_orders", order) in rows and all(r.table_name == "order_items" or r.id == order for r in rows)


def test_a_large_order_is_cut_into_parts(spark, sf_dir, monkeypatch):
    monkeypatch.setattr("stockyard.operators.catalog.PRODUCTS_PER_PART", 2)
    assert_same(jobs.bought_together(spark, sf_dir, 4), duck(sf_dir), load("bought_together", k=4))


def test_equal_catalogs_with_other_ids_have_no_differences(spark, sf_dir):
    shop = Shop(spark, sf_dir)
    other = shop.products.withColumns({"id": F.col("id") * 7, "uuid": F.lit("x")})
    moved = shop.product_variants.withColumns({"id": F.col("id") * 3, "product_id": F.col("product_id") * 7})
    assert compare_catalogs(shop.products, shop.product_variants, other, moved).isEmpty()
    priced = moved.withColumn("price", F.when(F.col("sku") == moved.first().sku, F.lit(-1)).otherwise(F.col("price")))
    assert [r.changed_columns for r in compare_catalogs(shop.products, shop.product_variants, other, priced).collect()
            ] == [["price"]]


def test_rejects_of_both_sheets(spark, sf_dir):
    got = {tuple(r) for r in jobs.sync_rejects(spark, sf_dir).collect()}
    shop = Shop(spark, sf_dir)
    stock = {r.sku: r.stock_count for r in shop.products.collect()}
    parents = {r[0] for r in feeds.variant_parent_skus(shop.variant_feed).collect()}
    expected, last = set(), {}
    for r in feeds.normalize_product_feed(shop.product_feed).orderBy("row_no").collect():
        if r.reject_reason:
            expected.add(("product", r.row_no, r.sku, r.reject_reason))
        else:
            last[r.sku] = r
    for r in last.values():
        merged = stock.get(r.sku, 0) + (0 if r.sku in parents else r.stock_adjust_count)
        if merged < 0 or r.price < 0:
            expected.add(("product", r.row_no, r.sku, "negative_stock" if merged < 0 else "negative_price"))
    assert {r for r in got if r[0] == "product"} == expected
    assert {r[3] for r in got if r[0] == "variant"} >= {"negative_stock"}


def test_every_selected_file_is_reported(spark, sf_dir, scratch_dir):
    results = jobs.media_publish_results(spark, sf_dir, store=f"{scratch_dir}/store")
    plan = jobs.ingest_media_dry_run(spark, sf_dir)
    assert results.select("path", "sku", "object_name").exceptAll(plan.select("path", "sku", "object_name")).isEmpty()
    assert results.count() == plan.count() and results.where("status <> 'published' or error is not null").isEmpty()
    with open(f"{scratch_dir}/blocked", "w"):  # a file where the store's folder should be
        pass
    failed = jobs.media_publish_results(spark, sf_dir, store=f"{scratch_dir}/blocked")
    assert failed.where("status = 'failed' and trim(error) <> '' and length > 0").count() == plan.count()


def test_completed_rows_of_five_tables(spark, sf_dir):
    rows = jobs.apply_defaults(spark, sf_dir)
    assert {r[0]: r[1] for r in rows.groupBy("table_name").count().collect()} == {
        t: spark.read.parquet(f"{sf_dir}/{t}.parquet").count() for t in jobs.INSERTED_COLUMNS}
    products = rows.where("table_name = 'products'").select(F.get_json_object("completed", "$.uuid").alias("uuid"))
    assert products.distinct().count() == products.count()
