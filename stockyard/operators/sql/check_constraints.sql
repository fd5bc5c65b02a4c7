WITH v AS (
  SELECT 'products' AS table_name, id, 'products_price_check' AS rule FROM products WHERE price < 0
  UNION ALL SELECT 'products', id, 'products_original_price_check' FROM products WHERE original_price < 0
  UNION ALL SELECT 'products', id, 'products_stock_count_check' FROM products WHERE stock_count < 0
  UNION ALL SELECT 'products', id, 'products_reserved_count_check' FROM products WHERE reserved_count < 0
  UNION ALL SELECT 'products', id, 'length:sku' FROM products WHERE length(sku) > 100
  UNION ALL SELECT 'products', id, 'length:name' FROM products WHERE length(name) > 255
  UNION ALL SELECT 'products', id, 'length:category' FROM products WHERE length(category) > 100
  UNION ALL SELECT 'product_variants', id, 'product_variants_price_check' FROM product_variants WHERE price < 0
  UNION ALL SELECT 'product_variants', id, 'product_variant_stock_count_check' FROM product_variants WHERE stock_count < 0
  UNION ALL SELECT 'product_variants', id, 'product_variant_reserved_count_check' FROM product_variants WHERE reserved_count < 0
  UNION ALL SELECT 'product_variants', id, 'length:sku' FROM product_variants WHERE length(sku) > 100
  UNION ALL SELECT 'product_variants', id, 'length:name' FROM product_variants WHERE length(name) > 255
  UNION ALL SELECT 'order_items', id, 'order_items_quantity_check' FROM order_items WHERE quantity <= 0
  UNION ALL SELECT 'shop_orders', id, 'orders_email_check' FROM shop_orders
            WHERE NOT regexp_full_match(email, '[^@]+@[^@]+\.[^@]+')
  UNION ALL SELECT 'shop_orders', id, 'enum:status' FROM shop_orders
            WHERE status NOT IN ('pending_payment', 'paid', 'processing', 'shipped', 'delivered', 'canceled', 'refunded')
  UNION ALL SELECT 'image_entities', id, 'length:alt_text' FROM image_entities WHERE length(alt_text) > 255
  UNION ALL SELECT 'image_entities', id, 'enum:entity_type' FROM image_entities
            WHERE entity_type NOT IN ('product', 'product_variant')
  UNION ALL SELECT 'users', id, 'enum:auth_provider' FROM users WHERE auth_provider <> '${provider}'
  UNION ALL SELECT 'products', id, 'not_null:' || c FROM (
            SELECT id, unnest([CASE WHEN uuid IS NULL THEN 'uuid' END, CASE WHEN sku IS NULL THEN 'sku' END,
                               CASE WHEN name IS NULL THEN 'name' END, CASE WHEN price IS NULL THEN 'price' END,
                               CASE WHEN stock_count IS NULL THEN 'stock_count' END,
                               CASE WHEN ready_for_sale IS NULL THEN 'ready_for_sale' END,
                               CASE WHEN reserved_count IS NULL THEN 'reserved_count' END,
                               CASE WHEN created_at IS NULL THEN 'created_at' END,
                               CASE WHEN updated_at IS NULL THEN 'updated_at' END]) AS c FROM products) t
            WHERE c IS NOT NULL
  UNION ALL SELECT 'users', id, 'not_null:name' FROM users WHERE name IS NULL
  UNION ALL SELECT 'order_items', id, 'not_null:' || c FROM (
            SELECT id, unnest([CASE WHEN order_id IS NULL THEN 'order_id' END,
                               CASE WHEN product_id IS NULL THEN 'product_id' END,
                               CASE WHEN name IS NULL THEN 'name' END,
                               CASE WHEN unit_price IS NULL THEN 'unit_price' END,
                               CASE WHEN quantity IS NULL THEN 'quantity' END]) AS c FROM order_items) t
            WHERE c IS NOT NULL
  UNION ALL SELECT 'shop_orders', id, 'not_null:' || c FROM (
            SELECT id, unnest([CASE WHEN order_number IS NULL THEN 'order_number' END,
                               CASE WHEN status IS NULL THEN 'status' END,
                               CASE WHEN currency IS NULL THEN 'currency' END,
                               CASE WHEN subtotal IS NULL THEN 'subtotal' END,
                               CASE WHEN discount_total IS NULL THEN 'discount_total' END,
                               CASE WHEN shipping_total IS NULL THEN 'shipping_total' END,
                               CASE WHEN tax_total IS NULL THEN 'tax_total' END,
                               CASE WHEN email IS NULL THEN 'email' END]) AS c FROM shop_orders) t
            WHERE c IS NOT NULL
  UNION ALL SELECT 'product_variants', id, 'not_null:' || c FROM (
            SELECT id, unnest([CASE WHEN product_id IS NULL THEN 'product_id' END,
                               CASE WHEN name IS NULL THEN 'name' END,
                               CASE WHEN stock_count IS NULL THEN 'stock_count' END,
                               CASE WHEN reserved_count IS NULL THEN 'reserved_count' END,
                               CASE WHEN sku IS NULL THEN 'sku' END, CASE WHEN price IS NULL THEN 'price' END,
                               CASE WHEN created_at IS NULL THEN 'created_at' END,
                               CASE WHEN updated_at IS NULL THEN 'updated_at' END]) AS c FROM product_variants) t
            WHERE c IS NOT NULL
  UNION ALL SELECT 'images', id, 'not_null:' || c FROM (
            SELECT id, unnest([CASE WHEN url IS NULL THEN 'url' END,
                               CASE WHEN created_at IS NULL THEN 'created_at' END,
                               CASE WHEN updated_at IS NULL THEN 'updated_at' END]) AS c FROM images) t
            WHERE c IS NOT NULL
  UNION ALL SELECT 'image_entities', id, 'not_null:' || c FROM (
            SELECT id, unnest([CASE WHEN entity_id IS NULL THEN 'entity_id' END,
                               CASE WHEN is_primary IS NULL THEN 'is_primary' END,
                               CASE WHEN image_id IS NULL THEN 'image_id' END,
                               CASE WHEN entity_type IS NULL THEN 'entity_type' END,
                               CASE WHEN created_at IS NULL THEN 'created_at' END,
                               CASE WHEN updated_at IS NULL THEN 'updated_at' END]) AS c FROM image_entities) t
            WHERE c IS NOT NULL
)
SELECT table_name, id, rule FROM v
