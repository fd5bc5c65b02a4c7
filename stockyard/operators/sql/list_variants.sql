WITH vi AS (
  SELECT entity_id, url FROM (
    SELECT l.entity_id, i.url,
           row_number() OVER (PARTITION BY l.entity_id ORDER BY l.sort_order ASC NULLS LAST, l.id) AS rn
    FROM image_entities l JOIN images i ON i.id = l.image_id
    WHERE l.is_primary AND l.entity_type = 'product_variant') t WHERE rn = 1)
SELECT p.uuid AS product_uuid,
       row_number() OVER (PARTITION BY p.id ORDER BY v.name COLLATE "C", v.id)::INTEGER AS position,
       v.sku, v.name, v.stock_count, coalesce(vi.url, '') AS image_url, v.price,
       coalesce(v.uuid, '') AS uuid
FROM products p JOIN product_variants v ON v.product_id = p.id
LEFT JOIN vi ON vi.entity_id = v.id
WHERE p.ready_for_sale
