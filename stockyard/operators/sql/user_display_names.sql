WITH decoded AS (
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
n AS (SELECT delivery_id, coalesce(json_extract_string(body, '$.data.first_name'), '') AS f,
             json_extract_string(body, '$.data.last_name') AS l FROM decoded),
j AS (SELECT delivery_id, f || CASE WHEN f <> '' AND l IS NOT NULL THEN ' ' ELSE '' END || coalesce(l, '') AS nm FROM n)
SELECT delivery_id, CASE WHEN nm = '' THEN 'User' ELSE nm END AS display_name FROM j
