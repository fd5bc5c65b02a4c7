WITH f AS (
  SELECT string_split(substr(path, length('${root}/') + 1), '/') AS parts, path, length
  FROM media_files WHERE starts_with(path, '${root}/')),
s AS (
  SELECT DISTINCT parts[len(parts) - 1] AS sku FROM f
  WHERE len(parts) >= 2 AND length > 0
    AND lower(regexp_extract(parts[len(parts)], '(\.[^.]*)$', 1)) IN ('.jpg', '.jpeg', '.png', '.webp')),
c AS (SELECT sku, regexp_extract(sku, '^(.*)-[^-]*$', 1) <> '' AS is_var FROM s),
r AS (
  SELECT c.sku,
         CASE WHEN c.is_var AND v.id IS NOT NULL THEN 'product_variant'
              WHEN p.id IS NOT NULL THEN 'product' END AS entity_type,
         CASE WHEN c.is_var AND v.id IS NOT NULL THEN v.id WHEN p.id IS NOT NULL THEN p.id END AS entity_id
  FROM c LEFT JOIN (SELECT sku, min(id) AS id FROM product_variants GROUP BY sku) v ON v.sku = c.sku
         LEFT JOIN (SELECT sku, min(id) AS id FROM products GROUP BY sku) p ON p.sku = c.sku)
SELECT sku, CASE WHEN entity_type IS NULL THEN 'unmatched' ELSE 'matched' END AS outcome, entity_type, entity_id
FROM r
