"""Integrity rules of the shop schema, run as table-wide jobs.

The database enforced these per statement; here each rule is a column
expression or an anti/semi join over whole tables, and violations are rows.
All checks of a table are evaluated in one scan: the rule names a row breaks
are gathered into an array and exploded, so no table is read once per rule.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockyard import schemas
from stockyard.operators.catalog import _ts

ORDER_STATUSES = ["pending_payment", "paid", "processing", "shipped", "delivered", "canceled", "refunded"]
ENTITY_TYPES = ["product", "product_variant"]
EMAIL_PATTERN = r"^[^@]+@[^@]+\.[^@]+\z"

# Column length limits (characters) declared by the schema.
LENGTHS = {
    "products": {"sku": 100, "name": 255, "category": 100},
    "product_variants": {"sku": 100, "name": 255},
    "image_entities": {"alt_text": 255},
}

# Named CHECK constraints: table -> [(rule, passing condition)].
def _named_checks(provider: str) -> dict[str, list[tuple[str, Column]]]:
    c = F.col
    return {
        "products": [("products_price_check", c("price") >= 0),
                     ("products_original_price_check", c("original_price") >= 0),
                     ("products_stock_count_check", c("stock_count") >= 0),
                     ("products_reserved_count_check", c("reserved_count") >= 0)],
        "product_variants": [("product_variants_price_check", c("price") >= 0),
                             ("product_variant_stock_count_check", c("stock_count") >= 0),
                             ("product_variant_reserved_count_check", c("reserved_count") >= 0)],
        "order_items": [("order_items_quantity_check", c("quantity") > 0)],
        "shop_orders": [("orders_email_check", c("email").rlike(EMAIL_PATTERN)),
                        ("enum:status", c("status").isin(ORDER_STATUSES))],
        "image_entities": [("enum:entity_type", c("entity_type").isin(ENTITY_TYPES))],
        "users": [("enum:auth_provider", c("auth_provider") == provider)],
    }


def constraint_violations(df: DataFrame, table: str, provider: str = "idp") -> DataFrame:
    """(table_name, id, rule) for every rule a row of ``table`` breaks; a null passes a check."""
    rules: list[Column] = []
    for name, ok in _named_checks(provider).get(table, []):
        rules.append(F.when(~ok, F.lit(name)))
    for col, limit in LENGTHS.get(table, {}).items():
        rules.append(F.when(F.length(col) > limit, F.lit(f"length:{col}")))
    for col in schemas.NOT_NULL.get(table, []):
        if col in df.columns:
            rules.append(F.when(F.col(col).isNull(), F.lit(f"not_null:{col}")))
    broken = df.select("id", F.array_compact(F.array(*rules)).alias("_rules"))
    return broken.filter(F.size("_rules") > 0).select(
        F.lit(table).alias("table_name"), "id", F.explode("_rules").alias("rule"))


def check_constraints(tables: dict[str, DataFrame], provider: str = "idp") -> DataFrame:
    parts = [constraint_violations(df, name, provider) for name, df in tables.items()]
    return reduce(DataFrame.unionByName, parts)


# Primary and unique keys: table -> key columns.
UNIQUE_KEYS = {
    "products": ["id", "sku", "uuid"],
    "product_variants": ["id", "sku"],
    "images": ["id"],
    "image_entities": ["id"],
    "shop_orders": ["id"],
    "order_items": ["id"],
    "users": ["id", "email"],
}


def check_unique(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, key_column, key_value, n_rows) for key values held by several rows.

    All keys of all tables go through one aggregation; nulls never collide.
    """
    parts = []
    for name, df in tables.items():
        for col in UNIQUE_KEYS.get(name, []):
            parts.append(df.select(F.lit(name).alias("table_name"), F.lit(col).alias("key_column"),
                                   F.col(col).cast("string").alias("key_value"))
                         .filter(F.col("key_value").isNotNull()))
    keys = reduce(DataFrame.unionByName, parts)
    counts = keys.groupBy("table_name", "key_column", "key_value").agg(
        F.count(F.lit(1)).alias("n_rows"))
    return counts.filter(F.col("n_rows") > 1)


# Foreign keys: (child table, column, parent table, parent column, condition on child).
REFERENCES = [
    ("image_entities", "image_id", "images", "id", None),
    ("order_items", "order_id", "shop_orders", "id", None),
    ("order_items", "product_id", "products", "id", None),
    ("order_items", "variant_id", "product_variants", "id", None),
    ("product_variants", "product_id", "products", "id", None),
    ("image_entities", "entity_id", "products", "id", ("entity_type", "product")),
    ("image_entities", "entity_id", "product_variants", "id", ("entity_type", "product_variant")),
]


def check_references(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, id, reference, missing_value) for non-null keys with no parent row.

    Each reference is an anti join of the child's key column against the
    parent's key column (both column-pruned), so no table is collected.
    """
    parts = []
    for child, col, parent, pcol, cond in REFERENCES:
        if child not in tables or parent not in tables:
            continue
        rows = tables[child]
        if cond is not None:
            rows = rows.filter(F.col(cond[0]) == cond[1])
        rows = rows.select("id", F.col(col).alias("missing_value")).filter(
            F.col("missing_value").isNotNull())
        keys = tables[parent].select(F.col(pcol).alias("missing_value"))
        orphans = rows.join(keys, "missing_value", "left_anti")
        parts.append(orphans.select(F.lit(child).alias("table_name"), "id",
                                    F.lit(f"{child}.{col}").alias("reference"), "missing_value"))
    return reduce(DataFrame.unionByName, parts)


def integrity_summary(constraints: DataFrame, unique: DataFrame, references: DataFrame) -> DataFrame:
    """(table_name, rule, violations) over the three checks' detail rows."""
    parts = [constraints.select("table_name", "rule"),
             unique.select("table_name", F.concat(F.lit("unique:"), "key_column").alias("rule")),
             references.select("table_name", F.concat(F.lit("ref:"), "reference").alias("rule"))]
    return (reduce(DataFrame.unionByName, parts)
            .groupBy("table_name", "rule").agg(F.count(F.lit(1)).alias("violations")))


def line_totals(items: DataFrame) -> DataFrame:
    """line_total = unit_price * quantity as decimal(10,2); null when it does not fit."""
    return items.select("id", (F.col("unit_price") * F.col("quantity")).try_cast("decimal(10,2)")
                        .alias("line_total"))


def grand_totals(orders: DataFrame) -> DataFrame:
    """grand_total = subtotal - discount + shipping + tax as decimal(12,2); null when it does not fit."""
    total = F.col("subtotal") - F.col("discount_total") + F.col("shipping_total") + F.col("tax_total")
    return orders.select("id", total.try_cast("decimal(12,2)").alias("grand_total"))


# Declared defaults per table (applied only to columns a row omits).
def defaults(table: str, as_of) -> dict[str, Column]:
    ts = _ts(as_of)
    common = {"created_at": ts, "updated_at": ts}
    table_defaults = {
        "products": {"stock_count": F.lit(0), "specs": F.lit("[]"), "ready_for_sale": F.lit(False),
                     "reserved_count": F.lit(0)},
        "product_variants": {"stock_count": F.lit(0), "reserved_count": F.lit(0),
                             "price": F.lit(0).cast("decimal(10,2)")},
        "image_entities": {"is_primary": F.lit(False), "sort_order": F.lit(0),
                           "entity_type": F.lit("product")},
        "shop_orders": {"status": F.lit("pending_payment"), "currency": F.lit("TWD"),
                        "discount_total": F.lit(0).cast("decimal(12,2)"),
                        "shipping_total": F.lit(0).cast("decimal(12,2)"),
                        "tax_total": F.lit(0).cast("decimal(12,2)")},
        "users": {"auth_provider": F.lit("idp")},
        "images": {},
    }
    return {**common, **table_defaults.get(table, {})}


def apply_defaults(df: DataFrame, table: str, as_of) -> DataFrame:
    """Complete rows that omit columns: declared defaults fill omitted columns,
    other omitted columns are null, and an explicit null stays null.

    A product's omitted ``uuid`` derives from its other columns, so a repeated
    run gives the same one; equal rows would share it.
    """
    schema = schemas.TABLES[table]
    fills = defaults(table, as_of)
    if table == "products":
        digest = F.sha2(F.to_json(F.struct(*df.columns)), 256)
        sizes = [(1, 8), (9, 4), (13, 4), (17, 4), (21, 12)]
        fills["uuid"] = F.concat_ws("-", *[F.substring(digest, start, size) for start, size in sizes])
    cols = []
    for field in schema.fields:
        if field.name in df.columns:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            cols.append(fills.get(field.name, F.lit(None)).cast(field.dataType).alias(field.name))
    return df.select(*cols)
