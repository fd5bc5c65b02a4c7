SELECT product_id, count(*)::BIGINT AS variant_count FROM product_variants GROUP BY product_id
