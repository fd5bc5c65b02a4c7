SELECT entity_type, entity_id, link_id, image_id, url FROM (
  SELECT l.entity_type, l.entity_id, l.id AS link_id, l.image_id, i.url,
         row_number() OVER (PARTITION BY l.entity_type, l.entity_id
                            ORDER BY l.sort_order ASC NULLS LAST, l.id) AS rn
  FROM image_entities l JOIN images i ON i.id = l.image_id
  WHERE l.is_primary) t
WHERE rn = 1
