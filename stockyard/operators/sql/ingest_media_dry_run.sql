WITH f AS (
  SELECT path, length, string_split(substr(path, length('${root}/') + 1), '/') AS parts
  FROM media_files WHERE starts_with(path, '${root}/')),
sc AS (
  SELECT path, length, parts[len(parts) - 1] AS sku, parts[len(parts)] AS file_name FROM f
  WHERE len(parts) >= 2 AND length > 0
    AND lower(regexp_extract(parts[len(parts)], '(\.[^.]*)$', 1)) IN ('.jpg', '.jpeg', '.png', '.webp')),
c AS (SELECT DISTINCT sku, regexp_extract(sku, '^(.*)-[^-]*$', 1) <> '' AS is_var FROM sc),
r AS (
  SELECT c.sku,
         CASE WHEN c.is_var AND v.id IS NOT NULL THEN 'product_variant' WHEN p.id IS NOT NULL THEN 'product' END AS entity_type,
         CASE WHEN c.is_var AND v.id IS NOT NULL THEN v.id WHEN p.id IS NOT NULL THEN p.id END AS entity_id
  FROM c LEFT JOIN (SELECT sku, min(id) AS id FROM product_variants GROUP BY sku) v ON v.sku = c.sku
         LEFT JOIN (SELECT sku, min(id) AS id FROM products GROUP BY sku) p ON p.sku = c.sku),
named AS (
  SELECT sc.path, sc.sku, sc.length, r.entity_type, r.entity_id,
         sc.sku || '/' || substr(sha256(concat_ws(chr(1), '${salt}', sc.path, '0')), 1, 12)
           || regexp_extract(sc.file_name, '(\.[^.]*)$', 1) AS object_name,
         CASE WHEN r.entity_type = 'product_variant' THEN 'Product Variant image for ' || sc.sku
              ELSE 'Product image for ' || sc.sku END AS alt_text,
         (row_number() OVER (PARTITION BY sc.sku ORDER BY string_split(sc.path, '/'), sc.path) - 1)::INTEGER AS sort_order
  FROM sc JOIN r ON r.sku = sc.sku WHERE r.entity_type IS NOT NULL),
planned AS (
  SELECT named.*, '${base_url}/products/' || object_name AS url, sort_order = 0 AS is_primary FROM named),
linked AS (
  SELECT DISTINCT l.entity_type, l.entity_id, i.url FROM image_entities l JOIN images i ON i.id = l.image_id),
plan AS (
  SELECT p.* FROM planned p
  WHERE NOT EXISTS (SELECT 1 FROM linked k WHERE k.entity_type = p.entity_type AND k.entity_id = p.entity_id
                    AND k.url = p.url))
SELECT path, sku, entity_type, entity_id, sort_order, is_primary, object_name, url, alt_text FROM plan
