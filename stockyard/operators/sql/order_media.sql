WITH f AS (
  SELECT path, length, string_split(substr(path, length('${root}/') + 1), '/') AS parts
  FROM media_files WHERE starts_with(path, '${root}/')),
s AS (
  SELECT path, parts[len(parts) - 1] AS sku FROM f
  WHERE len(parts) >= 2 AND length > 0
    AND lower(regexp_extract(parts[len(parts)], '(\.[^.]*)$', 1)) IN ('.jpg', '.jpeg', '.png', '.webp'))
SELECT path, sku,
       (row_number() OVER (PARTITION BY sku ORDER BY string_split(path, '/'), path) - 1)::INTEGER AS sort_order,
       row_number() OVER (PARTITION BY sku ORDER BY string_split(path, '/'), path) = 1 AS is_primary
FROM s
