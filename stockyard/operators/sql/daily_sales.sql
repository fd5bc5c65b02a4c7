SELECT CAST(timezone('UTC', o.created_at) AS DATE) AS day, o.currency, count(*) AS orders,
       CAST(coalesce(sum(l.units), 0) AS BIGINT) AS units,
       CAST(sum(o.subtotal - o.discount_total + o.shipping_total + o.tax_total) AS DECIMAL(22, 2)) AS revenue
FROM shop_orders o LEFT JOIN (SELECT order_id, sum(quantity) AS units FROM order_items GROUP BY 1) l ON l.order_id = o.id
WHERE o.created_at IS NOT NULL AND o.status IN ('paid', 'processing', 'shipped', 'delivered')
GROUP BY 1, 2
