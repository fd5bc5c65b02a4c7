WITH k AS (
  SELECT 'products' AS table_name, 'id' AS key_column, CAST(id AS VARCHAR) AS key_value FROM products
  UNION ALL SELECT 'products', 'sku', sku FROM products
  UNION ALL SELECT 'products', 'uuid', uuid FROM products
  UNION ALL SELECT 'product_variants', 'id', CAST(id AS VARCHAR) FROM product_variants
  UNION ALL SELECT 'product_variants', 'sku', sku FROM product_variants
  UNION ALL SELECT 'images', 'id', CAST(id AS VARCHAR) FROM images
  UNION ALL SELECT 'image_entities', 'id', CAST(id AS VARCHAR) FROM image_entities
  UNION ALL SELECT 'shop_orders', 'id', CAST(id AS VARCHAR) FROM shop_orders
  UNION ALL SELECT 'order_items', 'id', CAST(id AS VARCHAR) FROM order_items
  UNION ALL SELECT 'users', 'id', CAST(id AS VARCHAR) FROM users
  UNION ALL SELECT 'users', 'email', email FROM users)
SELECT table_name, key_column, key_value, count(*)::BIGINT AS n_rows
FROM k WHERE key_value IS NOT NULL
GROUP BY table_name, key_column, key_value HAVING count(*) > 1
