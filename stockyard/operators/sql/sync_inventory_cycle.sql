WITH pf_t AS (
  SELECT row_no, regexp_replace(coalesce(a, ''), '^[\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+|[\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+$', '', 'g') AS a, regexp_replace(coalesce(b, ''), '^[\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+|[\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+$', '', 'g') AS b, regexp_replace(coalesce(c, ''), '^[\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+|[\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+$', '', 'g') AS c, regexp_replace(coalesce(d, ''), '^[\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+|[\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+$', '', 'g') AS d,
         regexp_replace(coalesce(g, ''), '^[\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+|[\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+$', '', 'g') AS g, regexp_replace(coalesce(l, ''), '^[\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+|[\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+$', '', 'g') AS l
  FROM product_feed WHERE row_no <> 1),
pf_p AS (SELECT *, regexp_extract(g, '^[+-]?[0-9]+', 0) AS gi, regexp_extract(l, '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?', 0) AS ld FROM pf_t),
pf_v AS (SELECT *, TRY_CAST(gi AS INTEGER) AS gv, TRY_CAST(ld AS DECIMAL(10,2)) AS lv FROM pf_p),
pf AS (
  SELECT row_no, a AS sku, coalesce(gv, 0)::INTEGER AS stock_adjust_count, coalesce(lv, 0)::DECIMAL(10,2) AS price,
         CASE WHEN a = '' THEN 'blank_sku'
              WHEN (gi <> '' AND gv IS NULL) OR (ld <> '' AND lv IS NULL) THEN 'number_overflow' END AS reject_reason
  FROM pf_v),
vp AS (SELECT DISTINCT regexp_replace(coalesce(a, ''), '^[\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+|[\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+$', '', 'g') AS parent_sku FROM variant_feed WHERE row_no <> 1),
pw AS (
  SELECT * FROM (
    SELECT pf.sku, pf.price, CASE WHEN vp.parent_sku IS NOT NULL THEN 0 ELSE pf.stock_adjust_count END AS adj,
           row_number() OVER (PARTITION BY pf.sku ORDER BY pf.row_no DESC) AS rn
    FROM pf LEFT JOIN vp ON vp.parent_sku = pf.sku AND vp.parent_sku <> ''
    WHERE pf.reject_reason IS NULL) t WHERE rn = 1),
pm AS (
  SELECT pw.sku, p.sku IS NOT NULL AS existed, coalesce(p.stock_count, 0)::BIGINT + pw.adj AS new_stock,
         pw.price >= 0 AND coalesce(p.stock_count, 0)::BIGINT + pw.adj BETWEEN 0 AND 2147483647 AS ok
  FROM pw LEFT JOIN products p ON p.sku = pw.sku),
vf_t AS (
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
products_next AS (
  SELECT p.sku, p.id, CASE WHEN pm.ok THEN pw.price ELSE p.price END AS price
  FROM products p LEFT JOIN pm ON pm.sku = p.sku LEFT JOIN pw ON pw.sku = p.sku
  UNION ALL SELECT pw.sku, NULL, pw.price FROM pw JOIN pm ON pm.sku = pw.sku WHERE NOT pm.existed AND pm.ok),
pr AS (SELECT sku, min(id) AS id, arg_min(price, coalesce(id, -1)) AS price FROM products_next GROUP BY sku),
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
orphans AS (SELECT sku FROM vw WHERE parent_sku = '' OR parent_sku NOT IN (SELECT sku FROM products_next))
SELECT 'products' AS job,
       count(*) FILTER (WHERE NOT existed AND ok)::BIGINT AS inserted,
       count(*) FILTER (WHERE existed AND ok)::BIGINT AS updated,
       count(*) FILTER (WHERE existed AND NOT ok)::BIGINT AS rejected,
       0::BIGINT AS skipped,
       count(*) FILTER (WHERE ok)::BIGINT AS total
FROM pm
UNION ALL
SELECT 'variants',
       count(*) FILTER (WHERE NOT existed AND ok)::BIGINT,
       count(*) FILTER (WHERE existed AND ok)::BIGINT,
       count(*) FILTER (WHERE existed AND NOT ok)::BIGINT,
       (SELECT count(*) FROM orphans)::BIGINT,
       count(*) FILTER (WHERE ok)::BIGINT
FROM vm
