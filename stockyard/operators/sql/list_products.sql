WITH vc AS (SELECT product_id, count(*) AS n FROM product_variants GROUP BY product_id),
pi AS (
  SELECT entity_id, url FROM (
    SELECT l.entity_id, i.url,
           row_number() OVER (PARTITION BY l.entity_id ORDER BY l.sort_order ASC NULLS LAST, l.id) AS rn
    FROM image_entities l JOIN images i ON i.id = l.image_id
    WHERE l.is_primary AND l.entity_type = 'product') t WHERE rn = 1),
ranked AS (
  SELECT row_number() OVER (ORDER BY p.created_at DESC, p.id)::BIGINT AS position,
         p.id, p.uuid, p.sku, p.name, coalesce(p.slug, '') AS slug, p.price, p.original_price,
         p.stock_count, p.short_desc, coalesce(vc.n, 0)::BIGINT AS variant_count,
         coalesce(vc.n, 0) > 0 AS has_variant, pi.url AS primary_image_url
  FROM products p LEFT JOIN vc ON vc.product_id = p.id LEFT JOIN pi ON pi.entity_id = p.id
  WHERE p.ready_for_sale)
SELECT * FROM ranked
WHERE position > (${page} - 1) * ${per_page} AND position <= ${page} * ${per_page}
