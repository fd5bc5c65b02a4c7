WITH held AS (
  SELECT DISTINCT i.order_id, i.product_id FROM order_items i
  JOIN shop_orders o ON o.id = i.order_id AND o.status IN ('paid', 'processing', 'shipped', 'delivered')
  JOIN products p ON p.id = i.product_id AND p.ready_for_sale
  WHERE i.quantity > 0),
pairs AS (SELECT a.product_id, b.product_id AS other_id, count(*) AS orders
          FROM held a JOIN held b ON a.order_id = b.order_id AND a.product_id <> b.product_id GROUP BY 1, 2),
ranked AS (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY orders DESC, other_id) AS position FROM pairs)
SELECT product_id, position::INTEGER AS position, other_id, orders FROM ranked WHERE position <= ${k}
