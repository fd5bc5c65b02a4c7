WITH RECURSIVE decoded AS (
  SELECT delivery_id, body FROM (SELECT delivery_id, body FROM signup_events WHERE json_valid(body)) v
  WHERE json_type(body) = 'OBJECT'
    AND coalesce(json_type(body, '$.type') IN ('VARCHAR', 'NULL'), true)
    AND coalesce(json_type(body, '$.object') IN ('VARCHAR', 'NULL'), true)
    AND coalesce(json_type(body, '$.instance_id') IN ('VARCHAR', 'NULL'), true)
    AND coalesce(json_type(body, '$.timestamp') IN ('BIGINT', 'NULL') OR (json_type(body, '$.timestamp') = 'UBIGINT' AND TRY_CAST(json_extract_string(body, '$.timestamp') AS BIGINT) IS NOT NULL), true)
    AND coalesce(json_type(body, '$.data') IN ('OBJECT', 'NULL'), true)
    AND coalesce(json_type(body, '$.data.id') IN ('VARCHAR', 'NULL'), true)
    AND coalesce(json_type(body, '$.data.first_name') IN ('VARCHAR', 'NULL'), true)
    AND coalesce(json_type(body, '$.data.last_name') IN ('VARCHAR', 'NULL'), true)
    AND coalesce(json_type(body, '$.data.image_url') IN ('VARCHAR', 'NULL'), true)
    AND coalesce(json_type(body, '$.data.external_id') IN ('VARCHAR', 'NULL'), true)
    AND coalesce(json_type(body, '$.data.created_at') IN ('BIGINT', 'NULL') OR (json_type(body, '$.data.created_at') = 'UBIGINT' AND TRY_CAST(json_extract_string(body, '$.data.created_at') AS BIGINT) IS NOT NULL), true)
    AND coalesce(json_type(body, '$.data.updated_at') IN ('BIGINT', 'NULL') OR (json_type(body, '$.data.updated_at') = 'UBIGINT' AND TRY_CAST(json_extract_string(body, '$.data.updated_at') AS BIGINT) IS NOT NULL), true)
    AND coalesce(json_type(body, '$.data.email_addresses') IN ('ARRAY', 'NULL'), true)
    AND coalesce(list_bool_and(list_transform(json_extract(body, '$.data.email_addresses[*]'), lambda e: json_type(e) = 'NULL' OR (json_type(e) = 'OBJECT' AND coalesce(json_type(e, '$.id') IN ('VARCHAR', 'NULL'), true) AND coalesce(json_type(e, '$.email_address') IN ('VARCHAR', 'NULL'), true) AND coalesce(json_type(e, '$.verification') IN ('OBJECT', 'NULL'), true) AND coalesce(json_type(e, '$.verification.status') IN ('VARCHAR', 'NULL'), true) AND coalesce(json_type(e, '$.verification.strategy') IN ('VARCHAR', 'NULL'), true)))), true)),
signed_up AS (
  SELECT json_extract_string(body, '$.data.id') AS ident, unnest(json_extract(body, '$.data.email_addresses[*]')) AS e
  FROM decoded WHERE json_extract_string(body, '$.type') = 'user.created'
    AND coalesce(json_extract_string(body, '$.data.id'), '') <> ''),
owned AS (
  SELECT ident, lower(trim(json_extract_string(e, '$.email_address'), ' ')) AS address, 0 AS orders FROM signed_up
  WHERE json_extract_string(e, '$.verification.status') = 'verified'
  UNION ALL SELECT CASE WHEN auth_provider = '${provider}' THEN auth_provider_id END, lower(trim(email, ' ')), 0 FROM users
  UNION ALL SELECT NULL, lower(trim(email, ' ')), 1 FROM shop_orders),
valid AS (SELECT * FROM owned WHERE regexp_full_match(address, '[^@]+@[^@]+\.[^@]+')),
links AS (SELECT DISTINCT a.address AS a, b.address AS b FROM valid a JOIN valid b ON a.ident = b.ident),
reach AS (SELECT DISTINCT address AS a, address AS b FROM valid
          UNION SELECT r.a, l.b FROM reach r JOIN links l ON l.a = r.b),
customers AS (SELECT a AS address, min(b) AS customer FROM reach GROUP BY 1)
SELECT address, customer, CAST(sum(orders) AS BIGINT) AS orders FROM valid JOIN customers USING (address) GROUP BY 1, 2
