WITH f AS (
  SELECT string_split(substr(path, length('${root}/') + 1), '/') AS parts, path, length
  FROM media_files WHERE starts_with(path, '${root}/')),
s AS (
  SELECT DISTINCT parts[len(parts) - 1] AS sku FROM f
  WHERE len(parts) >= 2 AND length > 0
    AND lower(regexp_extract(parts[len(parts)], '(\.[^.]*)$', 1)) IN ('.jpg', '.jpeg', '.png', '.webp'))
SELECT sku,
       CASE WHEN regexp_extract(sku, '^(.*)-[^-]*$', 1) <> '' THEN 'product_variant' ELSE 'product' END
         AS candidate_type,
       CASE WHEN regexp_extract(sku, '^(.*)-[^-]*$', 1) <> '' THEN regexp_extract(sku, '^(.*)-[^-]*$', 1) END
         AS parent_sku
FROM s
