SELECT oi.product_id, sum(oi.quantity)::BIGINT AS units
FROM order_items oi JOIN shop_orders o ON o.id = oi.order_id
WHERE o.status IN ('paid', 'processing', 'shipped', 'delivered')
  AND o.created_at >= ${as_of} - INTERVAL (${days}) DAY
GROUP BY oi.product_id
