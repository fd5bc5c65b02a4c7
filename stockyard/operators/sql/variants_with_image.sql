WITH vi AS (
  SELECT entity_id, url FROM (
    SELECT l.entity_id, i.url,
           row_number() OVER (PARTITION BY l.entity_id ORDER BY l.sort_order ASC NULLS LAST, l.id) AS rn
    FROM image_entities l JOIN images i ON i.id = l.image_id
    WHERE l.is_primary AND l.entity_type = 'product_variant') t WHERE rn = 1)
SELECT v.id, v.product_id, v.sku, v.name, v.price, v.stock_count, coalesce(v.uuid, '') AS uuid,
       coalesce(vi.url, '') AS image_url
FROM product_variants v LEFT JOIN vi ON vi.entity_id = v.id
