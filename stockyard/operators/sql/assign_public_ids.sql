WITH pf_t AS (
  SELECT row_no, regexp_replace(coalesce(a, ''), '^[\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+|[\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+$', '', 'g') AS a, regexp_replace(coalesce(b, ''), '^[\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+|[\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+$', '', 'g') AS b, regexp_replace(coalesce(c, ''), '^[\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+|[\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+$', '', 'g') AS c, regexp_replace(coalesce(d, ''), '^[\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+|[\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+$', '', 'g') AS d,
         regexp_replace(coalesce(g, ''), '^[\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+|[\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+$', '', 'g') AS g, regexp_replace(coalesce(l, ''), '^[\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+|[\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+$', '', 'g') AS l
  FROM product_feed WHERE row_no <> 1),
pf_p AS (SELECT *, regexp_extract(g, '^[+-]?[0-9]+', 0) AS gi, regexp_extract(l, '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?', 0) AS ld FROM pf_t),
pf_v AS (SELECT *, TRY_CAST(gi AS INTEGER) AS gv, TRY_CAST(ld AS DECIMAL(10,2)) AS lv FROM pf_p),
pf AS (
  SELECT row_no, a AS sku, b AS name, c = 'Y' AS ready_for_sale, d AS short_desc,
         coalesce(gv, 0)::INTEGER AS stock_adjust_count, coalesce(lv, 0)::DECIMAL(10,2) AS price,
         CASE WHEN a = '' THEN 'blank_sku'
              WHEN (gi <> '' AND gv IS NULL) OR (ld <> '' AND lv IS NULL) THEN 'number_overflow' END AS reject_reason
  FROM pf_v),
vp AS (
  SELECT DISTINCT regexp_replace(coalesce(a, ''), '^[\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+|[\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+$', '', 'g') AS parent_sku FROM variant_feed WHERE row_no <> 1),
s AS (SELECT pf.*, CASE WHEN vp.parent_sku IS NOT NULL THEN 0 ELSE pf.stock_adjust_count END AS adj
      FROM pf LEFT JOIN vp ON vp.parent_sku = pf.sku AND vp.parent_sku <> ''
      WHERE pf.reject_reason IS NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY sku ORDER BY row_no DESC) AS rn,
             min(row_no) OVER (PARTITION BY sku) AS first_row_no FROM s),
vf_t AS (
  SELECT row_no, regexp_replace(coalesce(a, ''), '^[\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+|[\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+$', '', 'g') AS a, regexp_replace(coalesce(b, ''), '^[\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+|[\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+$', '', 'g') AS b, regexp_replace(coalesce(c, ''), '^[\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+|[\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+$', '', 'g') AS c, regexp_replace(coalesce(d, ''), '^[\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+|[\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+$', '', 'g') AS d, regexp_replace(coalesce(f, ''), '^[\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+|[\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+$', '', 'g') AS f
  FROM variant_feed WHERE row_no <> 1),
vf_p AS (SELECT *, regexp_extract(d, '^[+-]?[0-9]+', 0) AS di, regexp_extract(f, '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?', 0) AS fd FROM vf_t),
vf_v AS (SELECT *, TRY_CAST(di AS INTEGER) AS dv, TRY_CAST(fd AS DECIMAL(10,2)) AS fv FROM vf_p),
vf AS (
  SELECT row_no, a AS parent_sku, b AS sku, c AS name, coalesce(dv, 0)::INTEGER AS stock_adjust_count,
         coalesce(fv, 0)::DECIMAL(10,2) AS price,
         CASE WHEN b = '' THEN 'blank_sku'
              WHEN (di <> '' AND dv IS NULL) OR (fd <> '' AND fv IS NULL) THEN 'number_overflow' END AS reject_reason
  FROM vf_v),
vw AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY sku ORDER BY row_no DESC) AS rn
                 FROM vf WHERE reject_reason IS NULL) t WHERE rn = 1),
newp AS (SELECT DISTINCT sku FROM r WHERE rn = 1 AND sku NOT IN (SELECT sku FROM products)),
newv AS (SELECT sku FROM vw WHERE parent_sku <> '' AND parent_sku IN (SELECT sku FROM products)
         AND sku NOT IN (SELECT sku FROM product_variants))
SELECT 'product' AS entity, sku, substr(translate(to_base64(unhex(sha256(concat_ws(chr(1), '${salt}', 'product', sku, '0')))), '+/', '-_'), 1, 16) AS public_id FROM newp
UNION ALL
SELECT 'product_variant', sku, substr(translate(to_base64(unhex(sha256(concat_ws(chr(1), '${salt}', 'product_variant', sku, '0')))), '+/', '-_'), 1, 12) FROM newv
