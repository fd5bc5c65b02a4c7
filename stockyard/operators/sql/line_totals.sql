SELECT id, TRY_CAST(unit_price::DECIMAL(38,2) * quantity AS DECIMAL(10,2)) AS line_total FROM order_items
