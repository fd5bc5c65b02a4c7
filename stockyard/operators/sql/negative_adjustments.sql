WITH vf_t AS (
  SELECT row_no, regexp_replace(coalesce(a, ''), '^[\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+|[\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+$', '', 'g') AS a, regexp_replace(coalesce(b, ''), '^[\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+|[\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+$', '', 'g') AS b, regexp_replace(coalesce(c, ''), '^[\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+|[\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+$', '', 'g') AS c, regexp_replace(coalesce(d, ''), '^[\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+|[\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+$', '', 'g') AS d, regexp_replace(coalesce(f, ''), '^[\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+|[\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+$', '', 'g') AS f
  FROM variant_feed WHERE row_no <> 1),
vf_p AS (SELECT *, regexp_extract(d, '^[+-]?[0-9]+', 0) AS di, regexp_extract(f, '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?', 0) AS fd FROM vf_t),
vf_v AS (SELECT *, TRY_CAST(di AS INTEGER) AS dv, TRY_CAST(fd AS DECIMAL(10,2)) AS fv FROM vf_p),
vf AS (
  SELECT row_no, a AS parent_sku, b AS sku, c AS name, coalesce(dv, 0)::INTEGER AS stock_adjust_count,
         coalesce(fv, 0)::DECIMAL(10,2) AS price,
         CASE WHEN b = '' THEN 'blank_sku'
              WHEN (di <> '' AND dv IS NULL) OR (fd <> '' AND fv IS NULL) THEN 'number_overflow' END AS reject_reason
  FROM vf_v)
SELECT row_no, sku, stock_adjust_count FROM vf
WHERE reject_reason IS NULL AND stock_adjust_count < 0
