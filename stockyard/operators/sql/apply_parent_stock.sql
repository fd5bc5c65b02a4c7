WITH vf_t AS (
  SELECT row_no, regexp_replace(coalesce(a, ''), '^[\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+|[\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+$', '', 'g') AS a, regexp_replace(coalesce(b, ''), '^[\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+|[\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+$', '', 'g') AS b, regexp_replace(coalesce(d, ''), '^[\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+|[\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+$', '', 'g') AS d, regexp_replace(coalesce(f, ''), '^[\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+|[\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+$', '', 'g') AS f
  FROM variant_feed WHERE row_no <> 1),
vf_p AS (SELECT *, regexp_extract(d, '^[+-]?[0-9]+', 0) AS di, regexp_extract(f, '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?', 0) AS fd FROM vf_t),
vf_v AS (SELECT *, TRY_CAST(di AS INTEGER) AS dv, TRY_CAST(fd AS DECIMAL(10,2)) AS fv FROM vf_p),
vf AS (
  SELECT row_no, a AS parent_sku, b AS sku, coalesce(dv, 0)::INTEGER AS delta, coalesce(fv, 0)::DECIMAL(10,2) AS price,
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
  SELECT parent_sku, product_id, sum(new_stock)::BIGINT AS total_stock FROM vm WHERE ok GROUP BY parent_sku, product_id)
SELECT p.id, p.sku, coalesce(r.total_stock, p.stock_count)::INTEGER AS stock_count,
       CASE WHEN r.product_id IS NOT NULL THEN timezone('UTC', ${as_of}) ELSE timezone('UTC', p.updated_at) END AS updated_at,
       CASE WHEN r.product_id IS NOT NULL THEN 'updated' ELSE 'unchanged' END AS action
FROM products p LEFT JOIN (SELECT product_id, sum(total_stock) AS total_stock FROM rollup GROUP BY product_id) r
  ON r.product_id = p.id
