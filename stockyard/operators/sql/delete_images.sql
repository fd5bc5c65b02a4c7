WITH used AS (
  SELECT image_id FROM image_entities
  WHERE (entity_type = 'product' AND entity_id IN (SELECT id FROM products))
     OR (entity_type = 'product_variant' AND entity_id IN (SELECT id FROM product_variants))),
gone AS (SELECT id FROM images WHERE id NOT IN (SELECT image_id FROM used WHERE image_id IS NOT NULL))
SELECT 'images' AS table_name, id FROM gone
UNION ALL SELECT 'image_entities', id FROM image_entities WHERE image_id IN (SELECT id FROM gone)
