SELECT 'image_entities' AS table_name, l.id, 'image_entities.image_id' AS reference, l.image_id AS missing_value
FROM image_entities l WHERE l.image_id IS NOT NULL AND l.image_id NOT IN (SELECT id FROM images)
UNION ALL
SELECT 'order_items', i.id, 'order_items.order_id', i.order_id
FROM order_items i WHERE i.order_id IS NOT NULL AND i.order_id NOT IN (SELECT id FROM shop_orders)
UNION ALL
SELECT 'order_items', i.id, 'order_items.product_id', i.product_id
FROM order_items i WHERE i.product_id IS NOT NULL AND i.product_id NOT IN (SELECT id FROM products)
UNION ALL
SELECT 'order_items', i.id, 'order_items.variant_id', i.variant_id
FROM order_items i WHERE i.variant_id IS NOT NULL AND i.variant_id NOT IN (SELECT id FROM product_variants)
UNION ALL
SELECT 'product_variants', v.id, 'product_variants.product_id', v.product_id
FROM product_variants v WHERE v.product_id IS NOT NULL AND v.product_id NOT IN (SELECT id FROM products)
UNION ALL
SELECT 'image_entities', l.id, 'image_entities.entity_id', l.entity_id
FROM image_entities l WHERE l.entity_type = 'product' AND l.entity_id IS NOT NULL
  AND l.entity_id NOT IN (SELECT id FROM products)
UNION ALL
SELECT 'image_entities', l.id, 'image_entities.entity_id', l.entity_id
FROM image_entities l WHERE l.entity_type = 'product_variant' AND l.entity_id IS NOT NULL
  AND l.entity_id NOT IN (SELECT id FROM product_variants)
