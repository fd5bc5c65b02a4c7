WITH sales AS (
SELECT oi.product_id, sum(oi.quantity)::BIGINT AS units
FROM order_items oi JOIN shop_orders o ON o.id = oi.order_id
WHERE o.status IN ('paid', 'processing', 'shipped', 'delivered')
  AND o.created_at >= ${as_of} - INTERVAL (${days}) DAY
GROUP BY oi.product_id),
free AS (SELECT id AS product_id, sku, CAST(stock_count AS BIGINT) - reserved_count AS available
         FROM products WHERE ready_for_sale)
SELECT product_id, sku, available, units, units - available AS shortfall
FROM free JOIN sales USING (product_id) WHERE units > 0 AND units > available
