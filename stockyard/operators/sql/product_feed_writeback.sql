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
rows AS (SELECT row_no, regexp_replace(coalesce(a, ''), '^[\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+|[\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+$', '', 'g') AS k FROM product_feed WHERE row_no <> 1)
SELECT rows.row_no, 'H' AS col, 'Sheet1!H' || rows.row_no AS address, CAST(pm.new_stock AS VARCHAR) AS value
FROM rows JOIN pm ON pm.sku = rows.k AND pm.ok AND rows.k <> ''
UNION ALL
SELECT rows.row_no, 'G', 'Sheet1!G' || rows.row_no, '0'
FROM rows JOIN pm ON pm.sku = rows.k AND pm.ok AND rows.k <> ''
