WITH req AS (SELECT id FROM products WHERE NOT ready_for_sale),
blockers AS (
  SELECT product_id AS id FROM order_items
  UNION SELECT v.product_id FROM order_items i JOIN product_variants v ON v.id = i.variant_id),
blocked AS (SELECT id FROM req WHERE id IN (SELECT id FROM blockers)),
deleted AS (SELECT id FROM req WHERE id NOT IN (SELECT id FROM blocked))
SELECT 'products' AS table_name, id, 'deleted' AS outcome FROM deleted
UNION ALL SELECT 'products', id, 'blocked' FROM blocked
UNION ALL SELECT 'product_variants', v.id, 'deleted' FROM product_variants v
          WHERE v.product_id IN (SELECT id FROM deleted)
