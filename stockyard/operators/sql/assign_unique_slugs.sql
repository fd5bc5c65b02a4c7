WITH RECURSIVE pf_t AS (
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
win AS (SELECT sku, row_no, first_row_no, name, ready_for_sale, short_desc, adj::INTEGER AS stock_adjust_count, price
        FROM r WHERE rn = 1),
based AS (SELECT sku, first_row_no, regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(
    regexp_replace(coalesce(name, ''), '^[\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+|[\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+$', '', 'g'), '/', '-', 'g'), '[\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+', '-', 'g'),
    '[<>"''`%{}|\\^\[\]\x00-\x1F\x{7F}-\x{9F}]', '', 'g'), '-{2,}', '-', 'g'), '^-+|-+$', '', 'g') AS base_slug FROM win),
fam AS (SELECT *, regexp_replace(base_slug, '(-[0-9]+)+$', '') AS family FROM based),
famk AS (SELECT *, row_number() OVER (PARTITION BY family ORDER BY first_row_no, sku) AS k FROM fam),
walk AS (
  SELECT family, 0::BIGINT AS k, NULL::VARCHAR AS sku, NULL::BIGINT AS first_row_no, NULL::VARCHAR AS base_slug,
         NULL::VARCHAR AS slug, []::VARCHAR[] AS taken
  FROM (SELECT DISTINCT family FROM famk) d
  UNION ALL
  SELECT w.family, f.k, f.sku, f.first_row_no, f.base_slug, pick.slug, list_append(w.taken, pick.slug)
  FROM walk w JOIN famk f ON f.family = w.family AND f.k = w.k + 1,
  LATERAL (SELECT CASE WHEN j = 0 THEN f.base_slug ELSE f.base_slug || '-' || j END AS slug
           FROM range(0, len(w.taken) + 1) t(j)
           WHERE NOT list_contains(w.taken, CASE WHEN j = 0 THEN f.base_slug ELSE f.base_slug || '-' || j END)
           ORDER BY j LIMIT 1) pick),
slugs AS (SELECT sku, first_row_no, base_slug, slug FROM walk WHERE k > 0)
SELECT * FROM slugs
