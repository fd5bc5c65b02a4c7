SELECT id, TRY_CAST(subtotal::DECIMAL(38,2) - discount_total + shipping_total + tax_total AS DECIMAL(12,2))
       AS grand_total
FROM shop_orders
