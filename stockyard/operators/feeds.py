"""Cleaning spreadsheet feeds: typed rows, duplicates, parents, slug text and public ids.

Row order matters in a sheet (duplicates, slug counters and patches all
follow it), and Spark has no row order, so every feed row carries its sheet
``row_no`` and every ordered decision is made on it explicitly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockyard.functions import ids
from stockyard.functions.ranking import first_by
from stockyard.functions.text import lenient_int, lenient_money, slugify, slugify_ascii, trim_ws

HEADER_ROW = 1


def _reject_reason(sku, overflow):
    return (F.when(sku == "", F.lit("blank_sku"))
            .when(overflow, F.lit("number_overflow")))


def normalize_product_feed(feed: DataFrame) -> DataFrame:
    """Typed product rows: sku, name, ready flag, description, stock delta, price, reject reason.

    Cells are trimmed of the white-space set; numbers take the leading ASCII
    integer or decimal (else 0); a value too large for its type is 0 and the
    row is rejected with ``number_overflow``; a blank SKU is ``blank_sku``.
    """
    rows = feed.filter(F.col("row_no") != HEADER_ROW).select(
        "row_no", *[trim_ws(c).alias(c) for c in ("a", "b", "c", "d", "g", "l")])
    delta, delta_over = lenient_int(F.col("g"))
    price, price_over = lenient_money(F.col("l"))
    return rows.select(
        "row_no", F.col("a").alias("sku"), F.col("b").alias("name"),
        (F.col("c") == "Y").alias("ready_for_sale"), F.col("d").alias("short_desc"),
        delta.alias("stock_adjust_count"), price.alias("price"),
        _reject_reason(F.col("a"), delta_over | price_over).alias("reject_reason"))


def normalize_variant_feed(feed: DataFrame) -> DataFrame:
    """Typed variant rows: parent_sku, sku, name, stock delta, price, reject reason."""
    rows = feed.filter(F.col("row_no") != HEADER_ROW).select(
        "row_no", *[trim_ws(c).alias(c) for c in ("a", "b", "c", "d", "f")])
    delta, delta_over = lenient_int(F.col("d"))
    price, price_over = lenient_money(F.col("f"))
    return rows.select(
        "row_no", F.col("a").alias("parent_sku"), F.col("b").alias("sku"),
        F.col("c").alias("name"), delta.alias("stock_adjust_count"), price.alias("price"),
        _reject_reason(F.col("b"), delta_over | price_over).alias("reject_reason"))


def accepted(rows: DataFrame) -> DataFrame:
    return rows.filter(F.col("reject_reason").isNull()).drop("reject_reason")


def rejected(rows: DataFrame) -> DataFrame:
    return rows.filter(F.col("reject_reason").isNotNull())


def negative_adjustments(variant_rows: DataFrame) -> DataFrame:
    """Accepted variant rows whose stock delta is below zero, repeated SKUs included."""
    return accepted(variant_rows).filter(F.col("stock_adjust_count") < 0).select(
        "row_no", "sku", "stock_adjust_count")


def duplicate_skus(product_rows: DataFrame, variant_rows: DataFrame) -> DataFrame:
    """(feed, sku) listed in more than one accepted row, with surplus and winning row."""
    both = (accepted(product_rows).select(F.lit("product").alias("feed"), "sku", "row_no")
            .unionByName(accepted(variant_rows).select(F.lit("variant").alias("feed"), "sku", "row_no")))
    counts = both.groupBy("feed", "sku").agg(F.count(F.lit(1)).alias("n_rows"),
                                             F.max("row_no").alias("last_row_no"))
    return counts.filter(F.col("n_rows") > 1).select(
        "feed", "sku", "n_rows", (F.col("n_rows") - 1).alias("surplus"), "last_row_no")


def variant_parent_skus(variant_feed: DataFrame) -> DataFrame:
    """Distinct non-blank trimmed parent SKUs (column a) of the variant sheet's data rows."""
    parent = trim_ws("a")
    return (variant_feed.filter(F.col("row_no") != HEADER_ROW)
            .select(parent.alias("parent_sku")).filter(F.col("parent_sku") != "").distinct())


def suppress_parent_adjustments(product_rows: DataFrame, parent_skus: DataFrame) -> DataFrame:
    """Accepted product rows with the delta zeroed where the SKU parents variants.

    The parent set is joined as a marker (a left join on a distinct key set),
    so it is never collected and rows are never duplicated.
    """
    marks = parent_skus.select(F.col("parent_sku").alias("sku"), F.lit(True).alias("suppressed"))
    rows = accepted(product_rows).join(marks, "sku", "left")
    suppressed = F.coalesce("suppressed", F.lit(False))
    return rows.select(
        "row_no", "sku", "name", "ready_for_sale", "short_desc", "price",
        suppressed.alias("suppressed"),
        F.when(suppressed, F.lit(0)).otherwise(F.col("stock_adjust_count")).alias("stock_adjust_count"))


def dedupe_keep_last(rows: DataFrame, fields: list[str]) -> DataFrame:
    """One row per SKU: the largest ``row_no`` supplies ``fields``; ``first_row_no`` is the smallest.

    Earlier rows' deltas are dropped, never summed.  Both picks are partial
    aggregations, so a SKU repeated across a third of the sheet stays cheap.
    """
    last = first_by(rows, ["sku"], [F.col("row_no")], ["row_no", *fields], largest=True)
    first = rows.groupBy("sku").agg(F.min("row_no").alias("first_row_no"))
    return last.join(first, "sku").select("sku", "row_no", "first_row_no", *fields)


PRODUCT_FIELDS = ["name", "ready_for_sale", "short_desc", "stock_adjust_count", "price"]
VARIANT_FIELDS = ["parent_sku", "name", "stock_adjust_count", "price"]


def product_feed_winners(product_feed: DataFrame, variant_feed: DataFrame) -> DataFrame:
    """Cleaned, parent-suppressed, de-duplicated product sheet rows."""
    rows = normalize_product_feed(product_feed)
    suppressed = suppress_parent_adjustments(rows, variant_parent_skus(variant_feed))
    return dedupe_keep_last(suppressed, PRODUCT_FIELDS)


def variant_feed_winners(variant_feed: DataFrame) -> DataFrame:
    """Cleaned, accepted, de-duplicated variant sheet rows (largest row_no wins)."""
    return dedupe_keep_last(accepted(normalize_variant_feed(variant_feed)), VARIANT_FIELDS)


def slugify_catalog(products: DataFrame) -> DataFrame:
    """(id, slug) keeping case, CJK and emoji."""
    return products.select("id", slugify("name").alias("slug"))


def slugify_catalog_ascii(products: DataFrame) -> DataFrame:
    """(id, slug) lower-case ASCII only."""
    return products.select("id", slugify_ascii("name").alias("slug"))


def assign_public_ids(products: DataFrame, variants: DataFrame, product_feed: DataFrame,
                      variant_feed: DataFrame) -> DataFrame:
    """Public ids for SKUs a sync would insert: 16 characters for products, 12 for variants.

    Ids derive from (entity, sku, salt) so reruns agree; collisions with each
    other or with stored uuids of the same table are resolved exactly.
    """
    new_products = (product_feed_winners(product_feed, variant_feed).select("sku")
                    .join(products.select("sku"), "sku", "left_anti")
                    .select(F.lit("product").alias("entity"), "sku"))
    parents = products.select(F.col("sku").alias("parent_sku")).filter(F.col("parent_sku") != "").distinct()
    new_variants = (variant_feed_winners(variant_feed).join(parents, "parent_sku", "left_semi")
                    .select("sku").join(variants.select("sku"), "sku", "left_anti")
                    .select(F.lit("product_variant").alias("entity"), "sku"))
    rows = new_products.unionByName(new_variants)
    taken = (products.select(F.lit("product").alias("entity"), F.col("uuid").alias("v"))
             .unionByName(variants.select(F.lit("product_variant").alias("entity"), F.col("uuid").alias("v")))
             .filter(F.col("v").isNotNull()))

    def make(keys, attempt):
        entity = keys[0]
        length = F.when(entity == "product", F.lit(16)).otherwise(F.lit(12))
        return F.substring(ids.public_id(keys, 43, attempt), F.lit(1), length)

    return ids.assign_unique(rows, ["entity", "sku"], "public_id", make, taken=taken,
                             scope_cols=["entity"])
