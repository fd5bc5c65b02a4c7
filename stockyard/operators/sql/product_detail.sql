WITH p AS (
  SELECT id, specs,
         CASE WHEN specs IS NOT NULL AND json_valid(specs) AND json_type(specs) = 'ARRAY'
              THEN json_extract(specs, '$[*]') END AS elems
  FROM products),
v AS (
  SELECT id, specs, elems,
         CASE WHEN specs IS NULL THEN true
              WHEN elems IS NULL THEN false
              ELSE coalesce(list_bool_and(list_transform(elems, lambda x:
                     json_type(x) = 'NULL' OR (json_type(x) = 'OBJECT' AND coalesce(list_bool_and(list_transform(
                       list_filter(json_keys(x), lambda k: lower(k) IN ('spec_name', 'spec_value')),
                       lambda k: json_type(x, '$."' || k || '"') IN ('VARCHAR', 'NULL'))), true)))), true)
         END AS valid
  FROM p),
sp AS (SELECT id, valid,
       CASE WHEN specs IS NULL THEN []
            WHEN valid THEN list_transform(elems, lambda x: CASE WHEN json_type(x) = 'NULL'
                 THEN {'name': '', 'value': ''}
                 ELSE {'name': coalesce(list_last(list_filter(list_transform(
                                 list_filter(json_keys(x), lambda k: lower(k) = 'spec_name'),
                                 lambda k: json_extract_string(x, '$."' || k || '"')), lambda s: s IS NOT NULL)), ''),
                       'value': coalesce(list_last(list_filter(list_transform(
                                 list_filter(json_keys(x), lambda k: lower(k) = 'spec_value'),
                                 lambda k: json_extract_string(x, '$."' || k || '"')), lambda s: s IS NOT NULL)), '')}
                 END) END AS specs
FROM v),
vi AS (
  SELECT entity_id, url FROM (
    SELECT l.entity_id, i.url,
           row_number() OVER (PARTITION BY l.entity_id ORDER BY l.sort_order ASC NULLS LAST, l.id) AS rn
    FROM image_entities l JOIN images i ON i.id = l.image_id
    WHERE l.is_primary AND l.entity_type = 'product_variant') t WHERE rn = 1),
lvr AS (SELECT p.uuid AS product_uuid,
       row_number() OVER (PARTITION BY p.id ORDER BY v.name COLLATE "C", v.id)::INTEGER AS position,
       v.sku, v.name, v.stock_count, coalesce(vi.url, '') AS image_url, v.price,
       coalesce(v.uuid, '') AS uuid
FROM products p JOIN product_variants v ON v.product_id = p.id
LEFT JOIN vi ON vi.entity_id = v.id
WHERE p.ready_for_sale),
gal AS (SELECT l.entity_id AS product_id,
       row_number() OVER (PARTITION BY l.entity_id
                          ORDER BY l.sort_order ASC NULLS LAST, l.created_at, l.id)::INTEGER AS position,
       l.id AS link_id, i.url, l.is_primary, coalesce(l.sort_order, 0) AS sort_order
FROM image_entities l JOIN images i ON i.id = l.image_id
WHERE l.entity_type = 'product'),
imgs AS (SELECT product_id, list({'url': url, 'is_primary': is_primary} ORDER BY position) AS images
         FROM gal GROUP BY product_id),
vars AS (SELECT product_uuid, list({'name': name, 'sku': sku, 'stock_count': stock_count, 'image_url': image_url,
                                    'price': price, 'uuid': uuid} ORDER BY position) AS variants
         FROM lvr GROUP BY product_uuid)
SELECT p.uuid, p.sku, p.name, coalesce(p.slug, '') AS slug, p.price, p.original_price,
       coalesce(p.short_desc, '') AS short_desc, coalesce(p.full_desc, '') AS full_desc, p.stock_count,
       coalesce(imgs.images, []) AS images, sp.specs, coalesce(vars.variants, []) AS variants
FROM products p JOIN sp ON sp.id = p.id AND sp.valid
LEFT JOIN imgs ON imgs.product_id = p.id
LEFT JOIN vars ON vars.product_uuid = p.uuid
WHERE p.ready_for_sale
