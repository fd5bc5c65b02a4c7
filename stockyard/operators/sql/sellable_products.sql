SELECT id, uuid, sku, name, price, stock_count, timezone('UTC', created_at) AS created_at
FROM products WHERE ready_for_sale
