"""Catalog reads: sellable products, cards, best sellers, listing, detail documents.

All reads are declarative joins and aggregations.  Child collections (variant
counts, primary images, sales) are aggregated *before* they are joined to
products, so joins never fan out rows and a hot product is reduced by Spark's
map-side partial aggregation before any shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from stockyard.functions.json import once, specs_struct, with_json_value
from stockyard.functions.ranking import first_by, rank_within
from stockyard.session import stored
from stockyard.sources.tables import as_keys

# Order statuses that count as sold: paid or being fulfilled.
SOLD_STATUSES = ["paid", "processing", "shipped", "delivered"]


def _ts(as_of) -> Column:
    if isinstance(as_of, Column):
        return as_of
    if isinstance(as_of, dt.datetime):
        as_of = as_of.strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.lit(str(as_of)).cast("timestamp")


def sellable_products(products: DataFrame, uuids: DataFrame | list[str] | None = None) -> DataFrame:
    """Products with ``ready_for_sale`` true, optionally only those whose uuid is in ``uuids``.

    ``uuids`` is a list or a one-column DataFrame of public ids (joined, never collected).
    An unknown or unsellable id simply yields no row.
    """
    out = products.filter(F.col("ready_for_sale"))
    if uuids is not None:
        out = out.join(as_keys(products.sparkSession, uuids, "uuid"), "uuid", "left_semi")
    return out


def sellable_summary(products: DataFrame, uuids: DataFrame | None = None) -> DataFrame:
    return sellable_products(products, uuids).select(
        "id", "uuid", "sku", "name", "price", "stock_count", "created_at")


def variant_counts(variants: DataFrame) -> DataFrame:
    """Number of variant rows per ``product_id`` (whether or not the product exists)."""
    return variants.groupBy("product_id").agg(F.count(F.lit(1)).alias("variant_count"))


def primary_image(links: DataFrame, images: DataFrame) -> DataFrame:
    """The primary image of every (entity_type, entity_id) that has one.

    Among ``is_primary`` links whose image exists, the smallest ``sort_order``
    wins (null after every number), then the smaller link id.  A min over a
    struct keeps this a partial aggregation, robust to entities with many links.
    """
    primary = links.filter(F.col("is_primary")).select(
        "entity_type", "entity_id", F.col("id").alias("link_id"), "image_id", "sort_order")
    with_url = primary.join(images.select(F.col("id").alias("image_id"), "url"), "image_id")
    return first_by(
        with_url, ["entity_type", "entity_id"],
        [F.col("sort_order").isNull(), F.col("sort_order"), F.col("link_id")],
        ["link_id", "image_id", "url"])


def product_cards(products: DataFrame, variants: DataFrame, links: DataFrame,
                  images: DataFrame, uuids: DataFrame | None = None) -> DataFrame:
    """Listing cards of sellable products with true variant count and primary image."""
    counts = variant_counts(variants).withColumnRenamed("product_id", "id")
    product_images = (primary_image(links, images)
                      .filter(F.col("entity_type") == "product")
                      .select(F.col("entity_id").alias("id"), F.col("url").alias("primary_image_url")))
    cards = (sellable_products(products, uuids)
             .join(counts, "id", "left")
             .join(product_images, "id", "left"))
    vc = F.coalesce(F.col("variant_count"), F.lit(0)).cast("long")
    return cards.select(
        "id", "uuid", "sku", "name", F.coalesce("slug", F.lit("")).alias("slug"), "price",
        "original_price", "stock_count", "short_desc", "created_at",
        vc.alias("variant_count"), (vc > 0).alias("has_variant"), "primary_image_url")


def variants_with_image(variants: DataFrame, links: DataFrame, images: DataFrame) -> DataFrame:
    """Every variant with its own primary image URL ('' when none, no parent fallback)."""
    variant_images = (primary_image(links, images)
                      .filter(F.col("entity_type") == "product_variant")
                      .select(F.col("entity_id").alias("id"), F.col("url").alias("image_url")))
    return variants.join(variant_images, "id", "left").select(
        "id", "product_id", "sku", "name", "price", "stock_count",
        F.coalesce("uuid", F.lit("")).alias("uuid"),
        F.coalesce("image_url", F.lit("")).alias("image_url"))


def sold_since(as_of, days: int = 30, statuses: list[str] | None = None) -> Column:
    """Whether an order was created in ``[as_of - days, ...)`` and has a sold status (exact match)."""
    start = _ts(as_of) - F.make_dt_interval(F.lit(days))
    return F.col("status").isin(statuses or SOLD_STATUSES) & (F.col("created_at") >= start)


def qualifying_orders(orders: DataFrame, as_of, days: int = 30,
                      statuses: list[str] | None = None) -> DataFrame:
    return orders.filter(sold_since(as_of, days, statuses))


def qualifying_lines(items: DataFrame, orders: DataFrame, as_of, days: int = 30,
                     order_columns: list[str] | None = None) -> DataFrame:
    """Order lines of qualifying orders (lines of unknown orders never count)."""
    q = qualifying_orders(orders, as_of, days).select(
        F.col("id").alias("order_id"), *(order_columns or []))
    return items.join(q, "order_id", "inner")


def units_sold(items: DataFrame, orders: DataFrame, as_of, days: int = 30) -> DataFrame:
    """Sum of ``quantity`` per product over qualifying orders (one row per sold product)."""
    lines = qualifying_lines(items.select("order_id", "product_id", "quantity"), orders, as_of, days)
    return lines.groupBy("product_id").agg(F.sum("quantity").cast("long").alias("units"))


#: Products of one order that one task pairs with as many others; larger orders are cut into such parts.
PRODUCTS_PER_PART = 200
#: Pairs that one task finds and counts, about 100 bytes of memory each.
PAIRS_PER_TASK = 1_000_000
#: Order lines that one task sorts and frees of repeats.
LINES_PER_TASK = 1_000_000


def bought_together(items: DataFrame, orders: DataFrame, products: DataFrame, k: int = 6) -> DataFrame:
    """(product_id, position, other_id, orders): per sellable product the ``k`` sellable products
    most often in the same sold order, ties by smaller id.

    Repeated lines of a product count once per order; lines without a positive
    quantity don't count.  Every pair is counted once and then read both ways.
    An order with many products is cut into parts, and each pair of parts is a
    join key of its own, so no order has to fit one task.  The products of an
    order are few bytes but many pairs, so the number of tasks follows the pairs.
    """
    sold = orders.where(F.col("status").isin(SOLD_STATUSES)).select(F.col("id").alias("order_id"))
    sellable = products.where("ready_for_sale").select(F.col("id").alias("product_id"))
    held = stored(items.where("quantity > 0").select("order_id", "product_id").join(sellable, "product_id", "left_semi")
                  .repartition(items.count() // LINES_PER_TASK + 1, "order_id")
                  .join(sold, "order_id", "left_semi").distinct(), "bought")
    sizes = held.groupBy("order_id").agg(F.count("*").alias("_n"))
    expected = sizes.agg(F.sum(F.col("_n") * (F.col("_n") - 1) / 2)).first()[0] or 0
    tasks = int(expected // PAIRS_PER_TASK) + 1
    parts = sizes.select("order_id", F.ceil(F.col("_n") / PRODUCTS_PER_PART).alias("_parts"))
    held = held.join(parts.where("_parts > 1"), "order_id", "left").withColumn(
        "_parts", F.coalesce("_parts", F.lit(1)))
    own = F.pmod(F.xxhash64("product_id"), F.col("_parts"))
    every = F.explode(F.sequence(F.lit(0).cast("long"), F.col("_parts") - 1))
    low = held.select("order_id", F.col("product_id").alias("_low"), own.alias("_a"), every.alias("_b"))
    high = held.select("order_id", F.col("product_id").alias("_high"), own.alias("_b"), every.alias("_a"))
    by_part = ["order_id", "_a", "_b"]
    pairs = (low.repartition(tasks, *by_part).join(high.repartition(tasks, *by_part), by_part).where("_low < _high")
             .select("_low", "_high").repartition(tasks, "_low", "_high").groupBy("_low", "_high").agg(F.count("*").alias("orders")))
    both = pairs.select(F.explode(F.array(
        F.struct(F.col("_low").alias("product_id"), F.col("_high").alias("other_id")),
        F.struct(F.col("_high").alias("product_id"), F.col("_low").alias("other_id")))).alias("p"), "orders")
    # the limit on the rank lets Spark keep k rows per product and task before the shuffle
    best = Window.partitionBy("product_id").orderBy(F.desc("orders"), "other_id")
    return (both.select("p.product_id", "p.other_id", "orders")
            .withColumn("position", F.row_number().over(best)).where(F.col("position") <= k)
            .select("product_id", "position", "other_id", "orders"))


def daily_sales(items: DataFrame, orders: DataFrame) -> DataFrame:
    """(day, currency, orders, units, revenue) of sold orders by UTC day of creation.

    Lines are summed per order first, so an order's total counts once.
    """
    total = F.col("subtotal") - F.col("discount_total") + F.col("shipping_total") + F.col("tax_total")
    sold = orders.where(F.col("status").isin(SOLD_STATUSES) & F.col("created_at").isNotNull()).select(
        F.col("id").alias("order_id"), F.to_date("created_at").alias("day"), "currency", total.alias("_total"))
    units = items.groupBy("order_id").agg(F.sum("quantity").alias("_units"))
    return (sold.join(units, "order_id", "left").groupBy("day", "currency")
            .agg(F.count("*").alias("orders"), F.coalesce(F.sum("_units"), F.lit(0)).alias("units"),
                 F.sum("_total").cast("decimal(22,2)").alias("revenue")))


def customer_retention(orders: DataFrame) -> DataFrame:
    """(cohort, months_later, cohort_size, customers): how many of each month's new customers buy again.

    A customer is an email; the cohort is the month of the first sold order.
    Each customer is reduced to the set of months with an order, which the
    length of the history bounds, however many orders they place.
    """
    sold = orders.where(F.col("status").isin(SOLD_STATUSES) & F.col("created_at").isNotNull())
    months = sold.groupBy("email").agg(F.collect_set(F.trunc("created_at", "month")).alias("months"))
    active = (months.select(F.array_min("months").alias("cohort"), F.explode("months").alias("month"))
              .groupBy("cohort", "month").agg(F.count("*").alias("customers")))
    size = F.max(F.when(F.col("month") == F.col("cohort"), F.col("customers"))).over(Window.partitionBy("cohort"))
    return active.select("cohort", F.months_between("month", "cohort").cast("int").alias("months_later"),
                         size.alias("cohort_size"), "customers")


def restock_report(products: DataFrame, sales: DataFrame) -> DataFrame:
    """Sellable products that sold more than is left: free stock, units sold and the difference."""
    free = F.col("stock_count").cast("long") - F.col("reserved_count")
    return (products.where("ready_for_sale").select(F.col("id").alias("product_id"), "sku", free.alias("available"))
            .join(sales, "product_id").where("units > 0 and units > available")
            .withColumn("shortfall", F.col("units") - F.col("available")))


def _cards_of(chosen: DataFrame, variants: DataFrame, links: DataFrame, images: DataFrame) -> DataFrame:
    """Cards of a few chosen products: variants and links are cut to them before they are counted or searched."""
    keys = chosen.select("id")
    return product_cards(
        chosen,
        variants.join(keys.withColumnRenamed("id", "product_id"), "product_id", "left_semi"),
        links.filter(F.col("entity_type") == "product").join(
            keys.withColumnRenamed("id", "entity_id"), "entity_id", "left_semi"),
        images)


def hot_selling(products: DataFrame, variants: DataFrame, links: DataFrame, images: DataFrame,
                sales: DataFrame, k: int = 6) -> DataFrame:
    """Top ``k`` cards by units sold, then newest, then id; unsold products fill the rest."""
    order = [F.desc("units"), F.desc("created_at"), F.asc("id")]
    top = (sellable_products(products).join(sales.withColumnRenamed("product_id", "id"), "id", "left")
           .withColumn("units", F.coalesce("units", F.lit(0)).cast("long")).orderBy(*order).limit(k))
    cards = _cards_of(top.drop("units"), variants, links, images).join(top.select("id", "units"), "id")
    return cards.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"),
        "id", "uuid", "sku", "name", "price", "units", "variant_count", "has_variant",
        "primary_image_url", "created_at")


def list_products(products: DataFrame, variants: DataFrame, links: DataFrame, images: DataFrame,
                  page: int = 1, per_page: int = 15) -> DataFrame:
    """One page of cards, newest first, with the row's rank in the whole listing.

    The page is picked from the products alone; variants and image links are
    cut to its few rows before they are counted or searched.
    """
    if not isinstance(page, int) or page < 1:
        raise ValueError("page must be an integer >= 1")
    if not isinstance(per_page, int) or not 1 <= per_page <= 100:
        raise ValueError("per_page must be an integer between 1 and 100")
    skip = (page - 1) * per_page
    order = [F.desc("created_at"), F.asc("id")]
    chosen = sellable_products(products).orderBy(*order).offset(skip).limit(per_page)
    cards = _cards_of(chosen, variants, links, images)
    return cards.select(
        (F.row_number().over(Window.orderBy(*order)) + F.lit(skip)).cast("long").alias("position"),
        "id", "uuid", "sku", "name", "slug", "price", "original_price", "stock_count",
        "short_desc", "variant_count", "has_variant", "primary_image_url")


def product_gallery(links: DataFrame, images: DataFrame) -> DataFrame:
    """All images of each product in display order (sort_order, created_at, link id)."""
    product_links = links.filter(F.col("entity_type") == "product").select(
        F.col("entity_id").alias("product_id"), F.col("id").alias("link_id"), "image_id",
        "is_primary", "sort_order", F.col("created_at").alias("link_created_at"))
    joined = product_links.join(images.select(F.col("id").alias("image_id"), "url"), "image_id")
    ranked = rank_within(
        joined, ["product_id"],
        [F.col("sort_order").isNull(), F.col("sort_order"), F.col("link_created_at"),
         F.col("link_id")], "position")
    return ranked.select("product_id", "position", "link_id", "url", "is_primary",
                         F.coalesce("sort_order", F.lit(0)).alias("sort_order"))


def list_variants(products: DataFrame, variants_img: DataFrame,
                  uuids: DataFrame | None = None) -> DataFrame:
    """Variants of sellable products, ranked by name (code point order) then id."""
    parents = sellable_products(products, uuids).select(
        F.col("id").alias("product_id"), F.col("uuid").alias("product_uuid"))
    joined = variants_img.join(parents, "product_id")
    ranked = rank_within(joined, ["product_id"], [F.col("name"), F.col("id")], "position")
    return ranked.select("product_uuid", "position", "sku", "name", "stock_count", "image_url",
                         "price", "uuid")


def parse_product_specs(products: DataFrame) -> DataFrame:
    """(id, valid, specs) per product; see ``functions.json.specs_struct``."""
    parsed = with_json_value(products.select("id", "specs"), "specs", "_specs_v")
    return once(parsed, "_s", specs_struct("specs", "_specs_v")).select(
        "id", F.col("_s.valid").alias("valid"), F.col("_s.specs").alias("specs"))


DETAIL_IMAGE = "array<struct<url:string,is_primary:boolean>>"
DETAIL_VARIANT = ("array<struct<name:string,sku:string,stock_count:int,image_url:string,"
                  "price:decimal(10,2),uuid:string>>")


def product_detail_with_rejects(products: DataFrame, variants: DataFrame, links: DataFrame,
                                images: DataFrame, uuids: DataFrame | None = None
                                ) -> tuple[DataFrame, DataFrame]:
    """(documents, rejects) for sellable products.

    Each child collection is gathered per product and sorted by its position
    *before* joining to products, so the joins stay one-to-one.  Sellable
    products whose specs do not decode go to ``rejects`` with a reason.
    """
    sellable = sellable_products(products, uuids)
    specs = parse_product_specs(sellable)
    gallery = product_gallery(links, images).join(
        sellable.select(F.col("id").alias("product_id")), "product_id", "left_semi")
    images_per = gallery.groupBy("product_id").agg(
        F.array_sort(F.collect_list(F.struct("position", "url", "is_primary"))).alias("_imgs"))
    images_per = images_per.select(
        F.col("product_id").alias("id"),
        F.transform("_imgs", lambda x: F.struct(x["url"].alias("url"),
                                                 x["is_primary"].alias("is_primary"))).alias("images"))
    lv = list_variants(products, variants_with_image(variants, links, images), uuids)
    variants_per = lv.groupBy("product_uuid").agg(
        F.array_sort(F.collect_list(F.struct("position", "name", "sku", "stock_count",
                                             "image_url", "price", "uuid"))).alias("_vars"))
    variants_per = variants_per.select(
        F.col("product_uuid").alias("uuid"),
        F.transform("_vars", lambda x: F.struct(
            x["name"].alias("name"), x["sku"].alias("sku"), x["stock_count"].alias("stock_count"),
            x["image_url"].alias("image_url"), x["price"].alias("price"),
            x["uuid"].alias("uuid"))).alias("variants"))
    base = sellable.drop("specs").join(specs, "id")
    rejects = base.filter(~F.col("valid")).select(
        "id", "uuid", "sku", F.lit("invalid_specs").alias("reason"))
    docs = (base.filter(F.col("valid"))
            .join(images_per, "id", "left")
            .join(variants_per, "uuid", "left"))
    docs = docs.select(
        "uuid", "sku", "name",
        F.coalesce("slug", F.lit("")).alias("slug"), "price", "original_price",
        F.coalesce("short_desc", F.lit("")).alias("short_desc"),
        F.coalesce("full_desc", F.lit("")).alias("full_desc"), "stock_count",
        F.coalesce("images", F.array().cast(DETAIL_IMAGE)).alias("images"),
        "specs",
        F.coalesce("variants", F.array().cast(DETAIL_VARIANT)).alias("variants"))
    return docs, rejects


def product_detail(products: DataFrame, variants: DataFrame, links: DataFrame,
                   images: DataFrame, uuids: DataFrame | None = None) -> DataFrame:
    """One nested detail document per sellable product with valid specs."""
    return product_detail_with_rejects(products, variants, links, images, uuids)[0]


def catalog_json(details: DataFrame) -> DataFrame:
    """(uuid, doc): each detail document as one JSON object, nulls kept, [] for empties."""
    return details.select(
        "uuid", F.to_json(F.struct(*[F.col(c) for c in details.columns]),
                          {"ignoreNullFields": "false"}).alias("doc"))
