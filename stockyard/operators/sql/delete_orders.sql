WITH gone AS (SELECT id FROM shop_orders WHERE status = 'canceled')
SELECT 'shop_orders' AS table_name, id FROM gone
UNION ALL SELECT 'order_items', id FROM order_items WHERE order_id IN (SELECT id FROM gone)
