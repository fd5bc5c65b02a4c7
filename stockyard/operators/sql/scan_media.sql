WITH f AS (
  SELECT path, length, string_split(substr(path, length('${root}/') + 1), '/') AS parts
  FROM media_files WHERE starts_with(path, '${root}/'))
SELECT path, parts[len(parts) - 1] AS sku, parts[len(parts)] AS file_name, length
FROM f
WHERE len(parts) >= 2 AND length > 0
  AND lower(regexp_extract(parts[len(parts)], '(\.[^.]*)$', 1)) IN ('.jpg', '.jpeg', '.png', '.webp')
