WITH v AS (SELECT x.* REPLACE (p.sku AS product_id) FROM product_variants x LEFT JOIN products p ON p.id = x.product_id),
rv AS (SELECT x.* REPLACE (p.sku AS product_id) FROM replica_variants x LEFT JOIN replica_products p ON p.id = x.product_id),
prod AS (
  SELECT 'product' AS entity_type, coalesce(a.sku, b.sku) AS sku,
         CASE WHEN b.id IS NULL THEN 'missing' WHEN a.id IS NULL THEN 'extra' ELSE 'changed' END AS outcome,
         CASE WHEN a.id IS NULL OR b.id IS NULL THEN [] ELSE list_filter([CASE WHEN a.category IS DISTINCT FROM b.category THEN 'category' END, CASE WHEN a.full_desc IS DISTINCT FROM b.full_desc THEN 'full_desc' END, CASE WHEN a.name IS DISTINCT FROM b.name THEN 'name' END, CASE WHEN a.original_price IS DISTINCT FROM b.original_price THEN 'original_price' END, CASE WHEN a.price IS DISTINCT FROM b.price THEN 'price' END, CASE WHEN a.ready_for_sale IS DISTINCT FROM b.ready_for_sale THEN 'ready_for_sale' END, CASE WHEN a.reserved_count IS DISTINCT FROM b.reserved_count THEN 'reserved_count' END, CASE WHEN a.short_desc IS DISTINCT FROM b.short_desc THEN 'short_desc' END, CASE WHEN a.slug IS DISTINCT FROM b.slug THEN 'slug' END, CASE WHEN a.specs IS DISTINCT FROM b.specs THEN 'specs' END, CASE WHEN a.stock_count IS DISTINCT FROM b.stock_count THEN 'stock_count' END], lambda x: x IS NOT NULL) END AS changed_columns
  FROM (SELECT * FROM products QUALIFY row_number() OVER (PARTITION BY sku ORDER BY id) = 1) a
  FULL JOIN (SELECT * FROM replica_products QUALIFY row_number() OVER (PARTITION BY sku ORDER BY id) = 1) b ON a.sku = b.sku),
vari AS (
  SELECT 'product_variant' AS entity_type, coalesce(a.sku, b.sku) AS sku,
         CASE WHEN b.id IS NULL THEN 'missing' WHEN a.id IS NULL THEN 'extra' ELSE 'changed' END AS outcome,
         CASE WHEN a.id IS NULL OR b.id IS NULL THEN [] ELSE list_filter([CASE WHEN a.name IS DISTINCT FROM b.name THEN 'name' END, CASE WHEN a.price IS DISTINCT FROM b.price THEN 'price' END, CASE WHEN a.product_id IS DISTINCT FROM b.product_id THEN 'product_id' END, CASE WHEN a.reserved_count IS DISTINCT FROM b.reserved_count THEN 'reserved_count' END, CASE WHEN a.stock_count IS DISTINCT FROM b.stock_count THEN 'stock_count' END], lambda x: x IS NOT NULL) END AS changed_columns
  FROM (SELECT * FROM v QUALIFY row_number() OVER (PARTITION BY sku ORDER BY id) = 1) a
  FULL JOIN (SELECT * FROM rv QUALIFY row_number() OVER (PARTITION BY sku ORDER BY id) = 1) b ON a.sku = b.sku)
SELECT * FROM prod WHERE outcome <> 'changed' OR len(changed_columns) > 0
UNION ALL SELECT * FROM vari WHERE outcome <> 'changed' OR len(changed_columns) > 0
