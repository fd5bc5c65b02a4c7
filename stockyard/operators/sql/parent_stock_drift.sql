WITH s AS (SELECT product_id, sum(stock_count)::BIGINT AS variant_stock FROM product_variants GROUP BY product_id)
SELECT p.id AS product_id, p.sku, p.stock_count, s.variant_stock,
       (p.stock_count - s.variant_stock)::BIGINT AS drift
FROM products p JOIN s ON s.product_id = p.id
WHERE p.stock_count <> s.variant_stock
