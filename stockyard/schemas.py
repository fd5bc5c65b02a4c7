"""Explicit schemas of the shop tables, feeds and event payloads.

Nothing is inferred: every read passes one of these, so a malformed file fails
loudly instead of silently changing a column type.
"""

from __future__ import annotations

from pyspark.sql import types as T

L, I, S, B = T.LongType(), T.IntegerType(), T.StringType(), T.BooleanType()
TS = T.TimestampType()
MONEY = T.DecimalType(10, 2)
TOTAL = T.DecimalType(12, 2)


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


PRODUCTS = _struct(
    ("id", L), ("uuid", S), ("sku", S), ("name", S), ("price", MONEY),
    ("original_price", MONEY), ("category", S), ("stock_count", I), ("specs", S),
    ("ready_for_sale", B), ("full_desc", S), ("reserved_count", I), ("short_desc", S),
    ("slug", S), ("created_at", TS), ("updated_at", TS))

PRODUCT_VARIANTS = _struct(
    ("id", L), ("product_id", L), ("name", S), ("stock_count", I), ("reserved_count", I),
    ("sku", S), ("price", MONEY), ("uuid", S), ("created_at", TS), ("updated_at", TS))

IMAGES = _struct(("id", L), ("url", S), ("created_at", TS), ("updated_at", TS))

IMAGE_ENTITIES = _struct(
    ("id", L), ("entity_id", L), ("alt_text", S), ("is_primary", B), ("sort_order", I),
    ("created_at", TS), ("updated_at", TS), ("image_id", L), ("entity_type", S))

SHOP_ORDERS = _struct(
    ("id", L), ("order_number", L), ("status", S), ("currency", S), ("subtotal", TOTAL),
    ("discount_total", TOTAL), ("shipping_total", TOTAL), ("tax_total", TOTAL),
    ("email", S), ("created_at", TS), ("updated_at", TS))

ORDER_ITEMS = _struct(
    ("id", L), ("order_id", L), ("product_id", L), ("variant_id", L), ("name", S),
    ("image_url", S), ("unit_price", MONEY), ("quantity", I), ("metadata", S))

USERS = _struct(
    ("id", L), ("name", S), ("email", S), ("deleted_at", TS), ("auth_provider", S),
    ("auth_provider_id", S), ("created_at", TS), ("updated_at", TS))

PRODUCT_FEED = _struct(("row_no", L), *[(c, S) for c in "abcdefghijkl"])
VARIANT_FEED = _struct(("row_no", L), *[(c, S) for c in "abcdef"])

SIGNUP_EVENTS = _struct(("delivery_id", L), ("received_at", TS), ("body", S))

MEDIA_FILES = _struct(("path", S), ("modification_time", TS), ("length", L),
                      ("content", T.BinaryType()))

DRAFT_EVENTS = _struct(
    ("event_id", L), ("user_id", L), ("chat_id", L), ("session_type", S), ("event", S),
    ("input", S), ("ts", TS), ("seq", L), ("message_id", L), ("reply_to_message_id", L),
    ("received_at", TS))

BOT_PROMPTS = _struct(("prompt_id", L), ("user_id", L), ("chat_id", L), ("session_type", S),
                      ("message_id", L), ("sent_at", TS))

PRODUCT_SPECS = _struct(("id", L), ("product_id", L), ("spec_name", S), ("spec_value", S),
                        ("sort_order", I), ("created_at", TS), ("updated_at", TS))

TABLES: dict[str, T.StructType] = {
    "products": PRODUCTS,
    "product_variants": PRODUCT_VARIANTS,
    "images": IMAGES,
    "image_entities": IMAGE_ENTITIES,
    "shop_orders": SHOP_ORDERS,
    "order_items": ORDER_ITEMS,
    "users": USERS,
    "product_feed": PRODUCT_FEED,
    "variant_feed": VARIANT_FEED,
    "signup_events": SIGNUP_EVENTS,
    "media_files": MEDIA_FILES,
    "draft_events": DRAFT_EVENTS,
    "bot_prompts": BOT_PROMPTS,
    "product_specs": PRODUCT_SPECS,
    "replica_products": PRODUCTS,
    "replica_variants": PRODUCT_VARIANTS,
}

# Columns the shop schema declares NOT NULL, per table.
NOT_NULL: dict[str, list[str]] = {
    "products": ["id", "uuid", "sku", "name", "price", "stock_count", "ready_for_sale",
                 "reserved_count", "created_at", "updated_at"],
    "product_variants": ["id", "product_id", "name", "stock_count", "reserved_count", "sku",
                         "price", "created_at", "updated_at"],
    "images": ["id", "url", "created_at", "updated_at"],
    "image_entities": ["id", "entity_id", "is_primary", "image_id", "entity_type",
                       "created_at", "updated_at"],
    "shop_orders": ["id", "order_number", "status", "currency", "subtotal", "discount_total",
                    "shipping_total", "tax_total", "email"],
    "order_items": ["id", "order_id", "product_id", "name", "unit_price", "quantity"],
    "users": ["id", "name"],
}
