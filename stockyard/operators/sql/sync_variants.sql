WITH vf_t AS (
  SELECT row_no, regexp_replace(coalesce(a, ''), '^[\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+|[\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+$', '', 'g') AS a, regexp_replace(coalesce(b, ''), '^[\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+|[\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+$', '', 'g') AS b, regexp_replace(coalesce(d, ''), '^[\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+|[\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+$', '', 'g') AS d, regexp_replace(coalesce(f, ''), '^[\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+|[\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+$', '', 'g') AS f
       , regexp_replace(coalesce(c, ''), '^[\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+|[\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+$', '', 'g') AS c
  FROM variant_feed WHERE row_no <> 1),
vf_p AS (SELECT *, regexp_extract(d, '^[+-]?[0-9]+', 0) AS di, regexp_extract(f, '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?', 0) AS fd FROM vf_t),
vf_v AS (SELECT *, TRY_CAST(di AS INTEGER) AS dv, TRY_CAST(fd AS DECIMAL(10,2)) AS fv FROM vf_p),
vf AS (
  SELECT row_no, a AS parent_sku, b AS sku, c AS name, coalesce(dv, 0)::INTEGER AS delta, coalesce(fv, 0)::DECIMAL(10,2) AS price,
         CASE WHEN b = '' THEN 'blank_sku'
              WHEN (di <> '' AND dv IS NULL) OR (fd <> '' AND fv IS NULL) THEN 'number_overflow' END AS reject_reason
  FROM vf_v),
vw AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY sku ORDER BY row_no DESC) AS rn
                 FROM vf WHERE reject_reason IS NULL) t WHERE rn = 1),
pr AS (SELECT sku, min(id) AS id, arg_min(price, id) AS price FROM products GROUP BY sku),
priced AS (
  SELECT vw.sku, vw.parent_sku, pr.id AS product_id,
         CASE WHEN vw.price = 0 THEN pr.price ELSE vw.price END AS price, vw.delta
  FROM vw JOIN pr ON pr.sku = vw.parent_sku WHERE vw.parent_sku <> ''),
vm AS (
  SELECT priced.*, v.sku IS NOT NULL AS existed, coalesce(v.stock_count, 0)::BIGINT + priced.delta AS new_stock,
         priced.price >= 0 AND coalesce(v.stock_count, 0)::BIGINT + priced.delta BETWEEN 0 AND 2147483647 AS ok
  FROM priced LEFT JOIN product_variants v ON v.sku = priced.sku),
rollup AS (
  SELECT parent_sku, product_id, sum(new_stock)::BIGINT AS total_stock FROM vm WHERE ok GROUP BY parent_sku, product_id),
m AS (
  SELECT v.*, pr2.sku IS NOT NULL AS matched, pr2.product_id AS f_pid, pr2.price AS f_price,
         pr2.name AS f_name, v.stock_count::BIGINT + pr2.delta AS new_stock
  FROM product_variants v LEFT JOIN (SELECT priced.*, vw.name FROM priced JOIN vw ON vw.sku = priced.sku) pr2
    ON pr2.sku = v.sku),
existing AS (
  SELECT id, CASE WHEN act = 'updated' THEN f_pid ELSE product_id END AS product_id, sku,
         CASE WHEN act = 'updated' THEN f_name ELSE name END AS name,
         CASE WHEN act = 'updated' THEN f_price ELSE price END AS price,
         CASE WHEN act = 'updated' THEN new_stock::INTEGER ELSE stock_count END AS stock_count,
         reserved_count, uuid, timezone('UTC', created_at) AS created_at,
         CASE WHEN act = 'updated' THEN timezone('UTC', ${as_of}) ELSE timezone('UTC', updated_at) END AS updated_at,
         act AS action
  FROM (SELECT *, CASE WHEN NOT matched THEN 'unchanged'
                       WHEN f_price < 0 OR new_stock < 0 OR new_stock > 2147483647 THEN 'rejected'
                       ELSE 'updated' END AS act FROM m) t),
inserted AS (
  SELECT ('0x' || substr(sha256(concat_ws(chr(1), '${salt}', 'product_variant', p.sku, '0')), 1, 15))::BIGINT AS id, p.product_id, p.sku, vw.name, p.price, p.delta AS stock_count,
         0 AS reserved_count, substr(translate(to_base64(unhex(sha256(concat_ws(chr(1), '${salt}', 'product_variant', p.sku, '0')))), '+/', '-_'), 1, 12) AS uuid,
         timezone('UTC', ${as_of}) AS created_at, timezone('UTC', ${as_of}) AS updated_at, 'inserted' AS action
  FROM priced p JOIN vw ON vw.sku = p.sku
  WHERE p.sku NOT IN (SELECT sku FROM product_variants) AND p.delta >= 0 AND p.price >= 0)
SELECT * FROM existing UNION ALL SELECT * FROM inserted
