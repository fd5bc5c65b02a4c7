WITH sales AS (
  SELECT oi.product_id, sum(oi.quantity)::BIGINT AS units
  FROM order_items oi JOIN shop_orders o ON o.id = oi.order_id
  WHERE o.status IN ('paid', 'processing', 'shipped', 'delivered')
    AND o.created_at >= ${as_of} - INTERVAL (${days}) DAY
  GROUP BY oi.product_id),
vc AS (SELECT product_id, count(*) AS n FROM product_variants GROUP BY product_id),
pi AS (
  SELECT entity_id, url FROM (
    SELECT l.entity_id, i.url,
           row_number() OVER (PARTITION BY l.entity_id ORDER BY l.sort_order ASC NULLS LAST, l.id) AS rn
    FROM image_entities l JOIN images i ON i.id = l.image_id
    WHERE l.is_primary AND l.entity_type = 'product') t WHERE rn = 1),
ranked AS (
  SELECT p.id, p.uuid, p.sku, p.name, p.price, coalesce(s.units, 0)::BIGINT AS units,
         coalesce(vc.n, 0)::BIGINT AS variant_count, coalesce(vc.n, 0) > 0 AS has_variant,
         pi.url AS primary_image_url, timezone('UTC', p.created_at) AS created_at,
         row_number() OVER (ORDER BY coalesce(s.units, 0) DESC, p.created_at DESC, p.id) AS position
  FROM products p LEFT JOIN sales s ON s.product_id = p.id
  LEFT JOIN vc ON vc.product_id = p.id LEFT JOIN pi ON pi.entity_id = p.id
  WHERE p.ready_for_sale)
SELECT position::INTEGER AS position, id, uuid, sku, name, price, units, variant_count, has_variant,
       primary_image_url, created_at
FROM ranked WHERE position <= ${k}
