SELECT l.entity_id AS product_id,
       row_number() OVER (PARTITION BY l.entity_id
                          ORDER BY l.sort_order ASC NULLS LAST, l.created_at, l.id)::INTEGER AS position,
       l.id AS link_id, i.url, l.is_primary, coalesce(l.sort_order, 0) AS sort_order
FROM image_entities l JOIN images i ON i.id = l.image_id
WHERE l.entity_type = 'product'
