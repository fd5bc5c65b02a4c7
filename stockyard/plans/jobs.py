"""Ready-to-run jobs over a shop folder: one function per report or job.

Every function takes ``(spark, root)``, where ``root`` holds the shop tables
as ``<table>.parquet``, and returns a DataFrame.  Jobs whose purpose is to
write (syncs, ingests, audits, streams) write to a fresh folder below the
session's checkpoint root and return what they wrote, read back.

Time-dependent reports take ``as_of``; left out, it is the time of the latest
order (for sessions and drafts: the latest chat event), so a report over a
historical snapshot means "as of the end of the data" and is reproducible.
"""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockyard import schemas
from stockyard.functions import ids
from stockyard.operators import (
    approx, catalog, comparison, deletion, drafts, feeds, integrity, inventory, media, slugs,
)
from stockyard.operators import sessions as sess
from stockyard.operators import users as users_ops
from stockyard.plans import media_ingest, onboarding, sync
from stockyard.session import new_work_dir, ship_package
from stockyard.sources.media import scan_media as scan_media_files
from stockyard.sources.sinks import write_json_lines, write_table
from stockyard.sources.tables import Shop as ShopTables
from stockyard.sources.tables import as_keys, empty, stream_table
from stockyard.streaming import drafts as drafts_stream
from stockyard.streaming import hot_selling as hot_selling_stream
from stockyard.streaming import onboarding as onboarding_stream
from stockyard.streaming import sessions as sessions_stream
from stockyard.streaming import units_sold as units_stream

log = logging.getLogger(__name__)

MEDIA_ROOT = media.DEFAULT_ROOT
SHOP_TABLES = ["products", "product_variants", "images", "image_entities", "shop_orders",
               "order_items", "users"]


def Shop(spark: SparkSession, root: str) -> ShopTables:
    """The folder's tables; also makes the package importable on executors,
    since several jobs run library code inside tasks."""
    ship_package(spark)
    return ShopTables(spark, root)


def _latest(df: DataFrame, col: str) -> str:
    # Formatted by Spark in the session time zone, so no client-side conversion applies.
    return df.agg(F.date_format(F.max(col), "yyyy-MM-dd HH:mm:ss.SSSSSS")).first()[0]


def latest_order_time(spark: SparkSession, root: str) -> str:
    return _latest(Shop(spark, root).shop_orders, "created_at")


def latest_chat_time(spark: SparkSession, root: str) -> str:
    return _latest(Shop(spark, root).draft_events, "received_at")


def _as_of(spark, root, as_of):
    return latest_order_time(spark, root) if as_of is None else as_of


def _run_stream(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


# Catalog reads -------------------------------------------------------------

def sellable_products(spark, root, uuids=None):
    return catalog.sellable_summary(Shop(spark, root).products, uuids)


def variant_counts(spark, root):
    return catalog.variant_counts(Shop(spark, root).product_variants)


def primary_image(spark, root):
    s = Shop(spark, root)
    return catalog.primary_image(s.image_entities, s.images)


def product_cards(spark, root):
    s = Shop(spark, root)
    return catalog.product_cards(s.products, s.product_variants, s.image_entities, s.images)


def variants_with_image(spark, root):
    s = Shop(spark, root)
    return catalog.variants_with_image(s.product_variants, s.image_entities, s.images)


def units_sold(spark, root, as_of=None, days=30):
    s = Shop(spark, root)
    return catalog.units_sold(s.order_items, s.shop_orders, _as_of(spark, root, as_of), days)


def hot_selling(spark, root, as_of=None, days=30, k=6):
    s = Shop(spark, root)
    sales = catalog.units_sold(s.order_items, s.shop_orders, _as_of(spark, root, as_of), days)
    return catalog.hot_selling(s.products, s.product_variants, s.image_entities, s.images, sales, k)


def bought_together(spark, root, k=6):
    s = Shop(spark, root)
    return catalog.bought_together(s.order_items, s.shop_orders, s.products, k)


def daily_sales(spark, root):
    s = Shop(spark, root)
    return catalog.daily_sales(s.order_items, s.shop_orders)


def customer_retention(spark, root):
    return catalog.customer_retention(Shop(spark, root).shop_orders)


def restock_report(spark, root, as_of=None, days=30):
    return catalog.restock_report(Shop(spark, root).products, units_sold(spark, root, as_of, days))


def compare_catalogs(spark, root):
    s = Shop(spark, root)
    return comparison.compare_catalogs(s.products, s.product_variants, s.replica_products, s.replica_variants)


def list_products(spark, root, page=1, per_page=15):
    s = Shop(spark, root)
    return catalog.list_products(s.products, s.product_variants, s.image_entities, s.images, page, per_page)


def product_gallery(spark, root):
    s = Shop(spark, root)
    return catalog.product_gallery(s.image_entities, s.images)


def list_variants(spark, root, uuids=None):
    s = Shop(spark, root)
    return catalog.list_variants(s.products, variants_with_image(spark, root), uuids)


def parse_product_specs(spark, root):
    return catalog.parse_product_specs(Shop(spark, root).products)


def product_detail(spark, root, uuids=None, out_dir=None):
    """Detail documents; sellable products with invalid specs are written to ``rejects``."""
    s = Shop(spark, root)
    docs, rejects = catalog.product_detail_with_rejects(
        s.products, s.product_variants, s.image_entities, s.images, uuids)
    out = out_dir or new_work_dir(spark, "product_detail")
    write_table(rejects, f"{out}/rejects")
    return docs


def export_catalog_json(spark, root, out_dir=None):
    """Write one JSON detail document per line to a new folder and return (uuid, doc)."""
    s = Shop(spark, root)
    docs, rejects = catalog.product_detail_with_rejects(
        s.products, s.product_variants, s.image_entities, s.images)
    out = out_dir or new_work_dir(spark, "catalog_json")
    write_json_lines(catalog.catalog_json(docs), "doc", f"{out}/documents")
    write_table(rejects, f"{out}/rejects")
    text = spark.read.text(f"{out}/documents")
    return text.select(F.get_json_object("value", "$.uuid").alias("uuid"), F.col("value").alias("doc"))


def hot_selling_approx(spark, root, as_of=None, days=30, k=6):
    s = Shop(spark, root)
    return approx.hot_selling_approx(s.order_items, s.shop_orders, s.products,
                                     _as_of(spark, root, as_of), days, k)


def hot_selling_approx_stream(spark, root, as_of=None, days=30, k=6, work_dir=None):
    """Keep the ranking current over the folder's order lines until caught up."""
    s = Shop(spark, root)
    work = work_dir or new_work_dir(spark, "hot_selling_stream")
    _run_stream(hot_selling_stream.start(spark, stream_table(spark, root, "order_items"), s.shop_orders, s.products,
                                         _as_of(spark, root, as_of), work, days, k))
    return hot_selling_stream.current_ranking(spark, work)


def distinct_buyers_approx(spark, root, as_of=None, days=30):
    s = Shop(spark, root)
    return approx.distinct_buyers_approx(s.order_items, s.shop_orders, _as_of(spark, root, as_of), days)


def units_sold_stream(spark, root, as_of=None, days=30, work_dir=None):
    """Run the streaming units-sold job over the folder's order files until caught up."""
    work = work_dir or new_work_dir(spark, "units_sold_stream")
    q = units_stream.start(spark, stream_table(spark, root, "shop_orders"),
                           stream_table(spark, root, "order_items"), _as_of(spark, root, as_of), work, days)
    _run_stream(q)
    return units_stream.current_totals(spark, work)


# Feeds ----------------------------------------------------------------------

def normalize_product_feed(spark, root):
    return feeds.normalize_product_feed(Shop(spark, root).product_feed)


def normalize_variant_feed(spark, root):
    return feeds.normalize_variant_feed(Shop(spark, root).variant_feed)


def negative_adjustments(spark, root):
    return feeds.negative_adjustments(normalize_variant_feed(spark, root))


def duplicate_skus(spark, root):
    return feeds.duplicate_skus(normalize_product_feed(spark, root), normalize_variant_feed(spark, root))


def variant_parent_skus(spark, root):
    return feeds.variant_parent_skus(Shop(spark, root).variant_feed)


def suppress_parent_adjustments(spark, root):
    s = Shop(spark, root)
    return feeds.suppress_parent_adjustments(
        feeds.normalize_product_feed(s.product_feed), feeds.variant_parent_skus(s.variant_feed)
    ).select("row_no", "sku", "suppressed", "stock_adjust_count")


def dedupe_keep_last(spark, root):
    s = Shop(spark, root)
    return feeds.product_feed_winners(s.product_feed, s.variant_feed)


def slugify_catalog(spark, root):
    return feeds.slugify_catalog(Shop(spark, root).products)


def slugify_catalog_ascii(spark, root):
    return feeds.slugify_catalog_ascii(Shop(spark, root).products)


def assign_unique_slugs(spark, root):
    return slugs.assign_unique_slugs(dedupe_keep_last(spark, root))


def assign_public_ids(spark, root):
    s = Shop(spark, root)
    return feeds.assign_public_ids(s.products, s.product_variants, s.product_feed, s.variant_feed)


def resolve_variant_parents(spark, root):
    s = Shop(spark, root)
    return inventory.resolve_variant_parents(feeds.variant_feed_winners(s.variant_feed), s.products).select(
        "sku", "row_no", "parent_sku", "product_id", "parent_price", "price")


def inherit_variant_price(spark, root):
    s = Shop(spark, root)
    resolved = inventory.resolve_variant_parents(feeds.variant_feed_winners(s.variant_feed), s.products)
    return inventory.inherit_variant_price(resolved).select("sku", "price", "inherited")


def orphan_variants(spark, root):
    s = Shop(spark, root)
    return inventory.orphan_variants(feeds.variant_feed_winners(s.variant_feed), s.products)


# Inventory sync ------------------------------------------------------------

PRODUCT_SYNC_COLUMNS = ["id", "uuid", "sku", "name", "price", "stock_count", "ready_for_sale",
                        "short_desc", "slug", "created_at", "updated_at", "action"]
VARIANT_SYNC_COLUMNS = ["id", "product_id", "sku", "name", "price", "stock_count", "reserved_count",
                        "uuid", "created_at", "updated_at", "action"]


def _sync_products(spark, root, as_of):
    s = Shop(spark, root)
    return sync.sync_products(spark, s.products, s.product_feed, s.variant_feed,
                              _as_of(spark, root, as_of), new_work_dir(spark, "sync_products"))


def _sync_variants(spark, root, as_of):
    s = Shop(spark, root)
    return sync.sync_variants(spark, s.products, s.product_variants, s.variant_feed, s.product_feed,
                              _as_of(spark, root, as_of), new_work_dir(spark, "sync_variants"))


def sync_products(spark, root, as_of=None):
    return _sync_products(spark, root, as_of)["products"].select(*PRODUCT_SYNC_COLUMNS)


def product_feed_writeback(spark, root):
    """The patches of a product sync, from its merge outcomes alone."""
    s = Shop(spark, root)
    winners = feeds.product_feed_winners(s.product_feed, s.variant_feed)
    return inventory.product_feed_writeback(s.product_feed, inventory.merge_outcomes(s.products, winners))


def sync_variants(spark, root, as_of=None):
    return _sync_variants(spark, root, as_of)["product_variants"].select(*VARIANT_SYNC_COLUMNS)


def _priced_variants(s: ShopTables) -> DataFrame:
    return sync.variant_merge_inputs(s.products, s.variant_feed)[0]


def variant_feed_writeback(spark, root):
    """The patches of a variant sync, from its merge outcomes alone."""
    s = Shop(spark, root)
    return inventory.variant_feed_writeback(
        s.variant_feed, inventory.merge_outcomes(s.product_variants, _priced_variants(s)))


def parent_stock_rollup(spark, root):
    s = Shop(spark, root)
    return inventory.touched_parent_stock(s.product_variants, _priced_variants(s))


def parent_stock_writeback(spark, root):
    return inventory.parent_stock_writeback(Shop(spark, root).product_feed, parent_stock_rollup(spark, root))


def apply_parent_stock(spark, root, as_of=None, out_dir=None):
    """Write the next ``products.parquet`` and its ``counts`` (updated, total); return the changed columns."""
    out = out_dir or new_work_dir(spark, "parent_stock")
    write_table(inventory.apply_parent_stock(Shop(spark, root).products, parent_stock_rollup(spark, root),
                                             _as_of(spark, root, as_of)), f"{out}/products.parquet")
    products = spark.read.parquet(f"{out}/products.parquet")
    write_table(products.agg(F.count_if(F.col("action") == "updated").alias("updated"),
                             F.count("*").alias("total")), f"{out}/counts")
    return products.select("id", "sku", "stock_count", "updated_at", "action")


def sync_rejects(spark, root, out_dir=None):
    """Write the rows that both syncs reject to ``rejects`` and return them."""
    s = Shop(spark, root)
    out = out_dir or new_work_dir(spark, "sync_rejects")
    write_table(sync.sync_rejects(s.products, s.product_variants, s.product_feed, s.variant_feed), f"{out}/rejects")
    return spark.read.parquet(f"{out}/rejects")


def sync_inventory_cycle(spark, root, as_of=None):
    s = Shop(spark, root)
    out = new_work_dir(spark, "inventory_cycle")
    stats = sync.sync_inventory_cycle(spark, s.products, s.product_variants, s.product_feed,
                                      s.variant_feed, _as_of(spark, root, as_of), out)
    write_table(stats, f"{out}/cycle_stats")
    return spark.read.parquet(f"{out}/cycle_stats")


def parent_stock_drift(spark, root):
    s = Shop(spark, root)
    return inventory.parent_stock_drift(s.products, s.product_variants)


# Integrity -------------------------------------------------------------------

def _shop_tables(spark, root):
    s = Shop(spark, root)
    return {t: getattr(s, t) for t in SHOP_TABLES}


def check_constraints(spark, root, provider="idp"):
    out = new_work_dir(spark, "constraint_violations")
    write_table(integrity.check_constraints(_shop_tables(spark, root), provider), out)
    return spark.read.parquet(out)


def check_unique(spark, root):
    return integrity.check_unique(_shop_tables(spark, root))


def check_references(spark, root):
    return integrity.check_references(_shop_tables(spark, root))


def line_totals(spark, root):
    return integrity.line_totals(Shop(spark, root).order_items)


def grand_totals(spark, root):
    return integrity.grand_totals(Shop(spark, root).shop_orders)


def integrity_audit(spark, root, provider="idp"):
    """Write every check's detail rows and the per-(table, rule) summary."""
    tables = _shop_tables(spark, root)
    out = new_work_dir(spark, "integrity_audit")
    write_table(integrity.check_constraints(tables, provider), f"{out}/constraints")
    write_table(integrity.check_unique(tables), f"{out}/unique")
    write_table(integrity.check_references(tables), f"{out}/references")
    summary = integrity.integrity_summary(spark.read.parquet(f"{out}/constraints"),
                                          spark.read.parquet(f"{out}/unique"),
                                          spark.read.parquet(f"{out}/references"))
    write_table(summary, f"{out}/summary")
    return spark.read.parquet(f"{out}/summary")


def _delete(spark, root, table, requested, out):
    """Delete ids from ``table`` with all that depends on them: write the outcomes and the next snapshots."""
    tables = _shop_tables(spark, root)
    write_table(deletion.delete_rows(tables, table, requested), f"{out}/outcomes")
    outcomes = spark.read.parquet(f"{out}/outcomes")
    deleted = outcomes.where(F.col("outcome") == "deleted")
    for name in deletion.tables_reached(table):
        write_table(deletion.without_rows(tables[name], name, deleted), f"{out}/{name}.parquet")
    return outcomes


def cascade_delete(spark, root, out_dir=None):
    """Delete unsellable products and their variants, unless an order line names one of them."""
    requested = Shop(spark, root).products.filter(~F.col("ready_for_sale")).select("id")
    return _delete(spark, root, "products", requested, out_dir or new_work_dir(spark, "cascade_delete"))


def delete_orders(spark, root, order_ids=None, out_dir=None):
    """Delete orders (default: all canceled ones) with their lines."""
    requested = as_keys(spark, order_ids, "id", "long")
    if requested is None:
        requested = Shop(spark, root).shop_orders.where(F.col("status") == "canceled").select("id")
    out = out_dir or new_work_dir(spark, "delete_orders")
    return _delete(spark, root, "shop_orders", requested, out).select("table_name", "id")


def delete_images(spark, root, image_ids=None, out_dir=None):
    """Delete images (default: all unused ones) with their links.

    ``stale_files`` lists the URLs that no remaining image has, for the
    store's owner to delete.
    """
    s = Shop(spark, root)
    requested = as_keys(spark, image_ids, "id", "long")
    if requested is None:
        requested = deletion.unused_images(s.images, s.image_entities, s.products, s.product_variants)
    out = out_dir or new_work_dir(spark, "delete_images")
    deleted = _delete(spark, root, "images", requested, out).select("table_name", "id")
    write_table(deletion.stale_files(s.images, deleted), f"{out}/stale_files")
    return deleted


#: Columns that an insert names itself; the others are left to the schema's defaults.
INSERTED_COLUMNS = {
    "products": ["id", "sku", "name", "price", "category", "short_desc"],
    "product_variants": ["id", "product_id", "name", "sku"],
    "image_entities": ["id", "entity_id", "image_id", "alt_text"],
    "shop_orders": ["id", "order_number", "subtotal", "email"],
    "users": ["id", "name", "email", "auth_provider_id"],
}


def apply_defaults(spark, root, as_of=None, out_dir=None):
    """Insert the rows of five tables anew with only the columns an insert names, completed with defaults.

    Writes each completed table, ready to load, as ``<table>.parquet`` and
    returns (table_name, id, completed), the completed row as JSON.
    """
    s, t = Shop(spark, root), _as_of(spark, root, as_of)
    out = out_dir or new_work_dir(spark, "apply_defaults")
    parts = []
    for name, columns in INSERTED_COLUMNS.items():
        write_table(integrity.apply_defaults(getattr(s, name).select(*columns), name, t), f"{out}/{name}.parquet")
        rows = spark.read.parquet(f"{out}/{name}.parquet")
        parts.append(rows.select(F.lit(name).alias("table_name"), "id", F.to_json(
            F.struct(*rows.columns), {"ignoreNullFields": "false"}).alias("completed")))
    return reduce(DataFrame.unionByName, parts)


# Media -------------------------------------------------------------------------

def scan_media(spark, root, media_root=MEDIA_ROOT):
    return scan_media_files(Shop(spark, root).media_files, media_root)


def classify_media_dirs(spark, root, media_root=MEDIA_ROOT):
    return media.classify_media_dirs(scan_media(spark, root, media_root))


def resolve_media_entities(spark, root, media_root=MEDIA_ROOT):
    s = Shop(spark, root)
    return media.resolve_media_entities(classify_media_dirs(spark, root, media_root), s.products,
                                        s.product_variants)


def order_media(spark, root, media_root=MEDIA_ROOT):
    return media.order_media(scan_media(spark, root, media_root))


def name_media_objects(spark, root, media_root=MEDIA_ROOT, base_url=media.DEFAULT_BASE_URL):
    return media.name_media_objects(scan_media(spark, root, media_root),
                                    resolve_media_entities(spark, root, media_root), base_url)


def ingest_media_dry_run(spark, root, media_root=MEDIA_ROOT, base_url=media.DEFAULT_BASE_URL,
                         clean_first=False, store=None):
    """The files an ingest would publish; writes nothing.

    Logs the totals and, with ``clean_first``, the image rows and the objects
    in ``store`` that it would purge.
    """
    s = Shop(spark, root)
    parts = media_ingest.dry_run(spark, s.media_files, s.products, s.product_variants, s.images,
                                 s.image_entities, media_root, base_url, clean_first, store)
    for row in parts["summary"].collect():
        log.info("media dry run, %s: %d directories, %d images, %d skipped, %d bytes", *row)
    for name in ("purge_rows", "purge_objects"):
        if name in parts:
            for row in parts[name].toLocalIterator():
                log.info("media dry run, %s: %s", name.replace("_", " "), row.asDict())
    return parts["plan"]


def media_ingest_summary(spark, root, media_root=MEDIA_ROOT, base_url=media.DEFAULT_BASE_URL,
                         clean_first=False):
    s = Shop(spark, root)
    return media_ingest.dry_run(spark, s.media_files, s.products, s.product_variants, s.images,
                                s.image_entities, media_root, base_url, clean_first)["summary"]


def _ingest_media(spark, root, media_root, base_url, clean_first, as_of, store):
    s = Shop(spark, root)
    out = new_work_dir(spark, "media_ingest")
    return media_ingest.ingest(spark, s.media_files, s.products, s.product_variants, s.images,
                               s.image_entities, store or f"{out}/store", out,
                               _as_of(spark, root, as_of), media_root, base_url, clean_first)


def ingest_media(spark, root, media_root=MEDIA_ROOT, base_url=media.DEFAULT_BASE_URL,
                 clean_first=False, as_of=None, store=None):
    """Publish the drop folder to ``store`` (default: a new folder) and register the images."""
    return _ingest_media(spark, root, media_root, base_url, clean_first, as_of, store)["plan"]


def media_publish_results(spark, root, media_root=MEDIA_ROOT, base_url=media.DEFAULT_BASE_URL,
                          clean_first=False, as_of=None, store=None):
    """The same run, reported per selected file: published, or failed with the error."""
    results = _ingest_media(spark, root, media_root, base_url, clean_first, as_of, store)["results"]
    counts = results.groupBy("status").count().collect()
    log.info("media publishing: %s", {r["status"]: r["count"] for r in counts})
    return results.select("path", "sku", "object_name", "length", "status", "error")


def purge_entity_images(spark, root, media_root=MEDIA_ROOT, out_dir=None):
    """Remove the images of all entities in the drop folder; write the next image tables.

    ``stale_files`` lists the URLs that no remaining image has, for the
    store's owner to delete.
    """
    s = Shop(spark, root)
    out = out_dir or new_work_dir(spark, "purge_images")
    write_table(media.purge_entity_images(resolve_media_entities(spark, root, media_root), s.images,
                                          s.image_entities), f"{out}/removed")
    removed = spark.read.parquet(f"{out}/removed")
    write_table(deletion.without_rows(s.images, "images", removed), f"{out}/images.parquet")
    write_table(deletion.without_rows(s.image_entities, "image_entities", removed),
                f"{out}/image_entities.parquet")
    write_table(deletion.stale_files(s.images, removed), f"{out}/stale_files")
    return removed


def replicate_media_links(spark, root, media_root=MEDIA_ROOT, base_url=media.DEFAULT_BASE_URL,
                          as_of=None, out_dir=None):
    """Publish the drop folder and register its images in the replica catalog too.

    Writes the replica's new ``images`` and ``image_entities`` rows and returns
    the outcome of each published file, with the number of misses in ``n_missing``.
    """
    s = Shop(spark, root)
    t = _as_of(spark, root, as_of)
    published = ingest_media(spark, root, media_root, base_url, clean_first=True, as_of=t)
    out = out_dir or new_work_dir(spark, "media_replica")
    write_table(media.replicate_media_links(published, s.replica_products, s.replica_variants), f"{out}/outcomes")
    outcomes = spark.read.parquet(f"{out}/outcomes")
    found = outcomes.filter(F.col("outcome") == "registered").withColumnRenamed("replica_entity_id", "entity_id")
    images, links = media.register_images(found, found.select("path", F.lit("published").alias("status")),
                                          empty(spark, "images"), empty(spark, "image_entities"), t)
    write_table(images, f"{out}/images.parquet")
    write_table(links, f"{out}/image_entities.parquet")
    misses = outcomes.agg(F.count_if(F.col("outcome") == "missing").alias("n_missing"))
    return outcomes.crossJoin(F.broadcast(misses))


# Users -----------------------------------------------------------------------

def _decoded(spark, root):
    return users_ops.decode_user_events(Shop(spark, root).signup_events)


def validate_user_events(spark, root):
    return users_ops.validate_user_events(_decoded(spark, root))


def user_primary_emails(spark, root):
    return users_ops.user_primary_emails(_decoded(spark, root))


def user_display_names(spark, root):
    return users_ops.user_display_names(_decoded(spark, root))


def user_event_times(spark, root):
    return users_ops.user_event_times(_decoded(spark, root))


def onboard_users(spark, root, provider="idp"):
    s = Shop(spark, root)
    out = onboarding.onboard_users_job(spark, s.signup_events, s.users, new_work_dir(spark, "onboarding"),
                                       provider)
    return out["decisions"]


def sync_users(spark, root, provider="idp", out_dir=None):
    s = Shop(spark, root)
    out = onboarding.sync_users_job(spark, s.signup_events, s.users, out_dir or new_work_dir(spark, "sync_users"),
                                    provider)
    return out["decisions"]


def link_customers(spark, root, provider="idp", out_dir=None):
    s = Shop(spark, root)
    return onboarding.link_customers_job(spark, s.signup_events, s.users, s.shop_orders,
                                         out_dir or new_work_dir(spark, "customers"), provider)


def onboard_users_stream(spark, root, provider="idp", work_dir=None):
    work = work_dir or new_work_dir(spark, "onboarding_stream")
    q = onboarding_stream.start(spark, stream_table(spark, root, "signup_events"), Shop(spark, root).users,
                                work, provider)
    _run_stream(q)
    return onboarding_stream.decisions(spark, work)


# Sessions and drafts ---------------------------------------------------------

def draft_states(spark, root):
    return drafts.draft_states(Shop(spark, root).draft_events)


def draft_states_stream(spark, root, work_dir=None):
    work = work_dir or new_work_dir(spark, "draft_states_stream")
    _run_stream(drafts_stream.start(spark, stream_table(spark, root, "draft_events"), work))
    return drafts_stream.current_states(spark, work)


def upsert_sessions(spark, root):
    return sess.upsert_sessions(None, sess.session_writes(Shop(spark, root).draft_events))


def session_upserts_stream(spark, root, work_dir=None):
    work = work_dir or new_work_dir(spark, "session_upserts_stream")
    _run_stream(sessions_stream.start(spark, stream_table(spark, root, "draft_events"), work))
    return sessions_stream.current_sessions(spark, work)


def active_sessions(spark, root, as_of=None):
    return sess.active_sessions(upsert_sessions(spark, root),
                                latest_chat_time(spark, root) if as_of is None else as_of)


def open_sessions(spark, root, as_of=None, out_dir=None):
    """Open every chat user's draft at ``as_of``; write the ``sessions`` table with the new ones."""
    t = latest_chat_time(spark, root) if as_of is None else as_of
    events = Shop(spark, root).draft_events.where(F.col("received_at") <= F.lit(str(t)).cast("timestamp"))
    out = out_dir or new_work_dir(spark, "open_sessions")
    write_table(sess.open_drafts(events.where(F.col("session_type") == drafts.SESSION_TYPE),
                                 drafts.draft_states(events), t), f"{out}/drafts")
    opened = spark.read.parquet(f"{out}/drafts")
    known = sess.upsert_sessions(None, sess.session_writes(events))
    write_table(sess.upsert_sessions(known, sess.new_draft_writes(opened, known, t)), f"{out}/sessions")
    return opened


def delete_sessions(spark, root):
    return sess.delete_sessions(upsert_sessions(spark, root), sess.ended_session_keys(draft_states(spark, root)))


def materialize_drafts(spark, root, file_url_prefix="chatfile://", as_of=None):
    """Completed drafts as catalog rows; products, specs, images and links are appended
    with new unique ids to next snapshots."""
    s = Shop(spark, root)
    rows = sess.materialize_drafts(drafts.draft_states(s.draft_events), file_url_prefix)
    out = new_work_dir(spark, "materialized_drafts")
    write_table(rows, f"{out}/drafts")
    rows = spark.read.parquet(f"{out}/drafts")
    ts = F.lit(str(latest_chat_time(spark, root) if as_of is None else as_of)).cast("timestamp")
    keyed = rows.withColumn("_key", F.concat(F.lit("draft-"), F.col("user_id").cast("string"),
                                             F.lit("-"), F.col("sku")))
    with_id = ids.assign_unique(keyed.select("_key", "user_id"), ["_key"], "id",
                                lambda k, a: ids.row_id([F.lit("products"), *k], a), taken=s.products.select("id"))
    with_uuid = ids.assign_unique(with_id, ["_key"], "uuid",
                                  lambda k, a: ids.public_id([F.lit("product"), *k], 16, a),
                                  taken=s.products.select("uuid"))
    prod = keyed.join(with_uuid, ["_key", "user_id"])
    new_products = integrity.apply_defaults(prod.select(
        "id", "uuid", "sku", "name", "price", "category", "stock_count", "short_desc",
        ts.alias("created_at"), ts.alias("updated_at")), "products", ts)
    write_table(s.products.unionByName(new_products), f"{out}/products.parquet")
    specs = prod.select(F.col("id").alias("product_id"), F.explode("specs").alias("s")).select(
        "product_id", "s.spec_name", "s.spec_value", "s.sort_order")
    specs = specs.withColumn("id", ids.row_id([F.lit("product_specs"), F.col("product_id"), F.col("sort_order")]))
    write_table(specs.select("id", "product_id", "spec_name", "spec_value", "sort_order",
                             ts.alias("created_at"), ts.alias("updated_at")), f"{out}/product_specs.parquet")
    imgs = prod.select(F.col("id").alias("entity_id"), F.explode("images").alias("i")).select(
        "entity_id", "i.url", "i.alt_text", "i.is_primary", "i.sort_order")
    imgs = ids.assign_unique(imgs, ["entity_id", "sort_order"], "image_id",
                             lambda k, a: ids.row_id([F.lit("images"), *k], a), taken=s.images.select("id"))
    imgs = ids.assign_unique(imgs, ["entity_id", "sort_order"], "link_id",
                             lambda k, a: ids.row_id([F.lit("image_entities"), *k], a),
                             taken=s.image_entities.select("id"))
    write_table(s.images.unionByName(imgs.select(F.col("image_id").alias("id"), "url", ts.alias("created_at"),
                                                 ts.alias("updated_at"))), f"{out}/images.parquet")
    write_table(s.image_entities.unionByName(imgs.select(
        F.col("link_id").alias("id"), "entity_id", "alt_text", "is_primary", "sort_order",
        ts.alias("created_at"), ts.alias("updated_at"), F.col("image_id"),
        F.lit("product").alias("entity_type"))), f"{out}/image_entities.parquet")
    return rows


def route_messages(spark, root):
    return sess.route_messages(Shop(spark, root).draft_events)


def set_expected_replies(spark, root, as_of=None):
    t = latest_chat_time(spark, root) if as_of is None else as_of
    return sess.set_expected_replies(upsert_sessions(spark, root), Shop(spark, root).bot_prompts, t)


def match_replies(spark, root, as_of=None):
    events = Shop(spark, root).draft_events
    t = latest_chat_time(spark, root) if as_of is None else as_of
    expected = set_expected_replies(spark, root, t)
    return sess.match_replies(drafts.first_arrivals(events), expected, t)
