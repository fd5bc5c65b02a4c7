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
acc AS (
  SELECT s.delivery_id, s.received_at, d.body, json_extract_string(d.body, '$.data.id') AS ident,
         json_extract(d.body, '$.data.email_addresses[*]') AS emails
  FROM signup_events s JOIN decoded d ON d.delivery_id = s.delivery_id
  WHERE json_extract_string(d.body, '$.type') = 'user.created'
    AND coalesce(json_extract_string(d.body, '$.data.id'), '') <> ''),
dec AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY ident ORDER BY received_at, delivery_id) AS rn FROM acc) t
  WHERE rn = 1),
f AS (
  SELECT ident, received_at, delivery_id,
         coalesce(json_extract_string(body, '$.data.first_name'), '') AS fn,
         json_extract_string(body, '$.data.last_name') AS ln,
         CASE WHEN len(list_filter(emails, lambda x: json_extract_string(x, '$.verification.status') = 'verified')) > 0 THEN json_extract_string(list_filter(emails, lambda x: json_extract_string(x, '$.verification.status') = 'verified')[1], '$.email_address')
              ELSE json_extract_string(emails[1], '$.email_address') END AS email,
         epoch_ms(coalesce(TRY_CAST(json_extract_string(body, '$.timestamp') AS BIGINT), 0)) AS event_time,
         ident IN (SELECT auth_provider_id FROM users WHERE auth_provider = '${provider}'
                   AND auth_provider_id IS NOT NULL) AS existing
  FROM dec),
named AS (
  SELECT *, CASE WHEN fn || CASE WHEN fn <> '' AND ln IS NOT NULL THEN ' ' ELSE '' END || coalesce(ln, '') = ''
                 THEN 'User'
                 ELSE fn || CASE WHEN fn <> '' AND ln IS NOT NULL THEN ' ' ELSE '' END || coalesce(ln, '') END AS name
  FROM f),
fresh AS (
  SELECT *, coalesce(email IN (SELECT email FROM users WHERE email IS NOT NULL), false) AS stored,
         row_number() OVER (PARTITION BY email ORDER BY received_at, delivery_id) AS email_rank
  FROM named WHERE NOT existing),
decided AS (
  SELECT ident, CASE WHEN email IS NULL THEN 'created' WHEN stored THEN 'email_taken'
                     WHEN email_rank = 1 THEN 'created' ELSE 'email_taken' END AS outcome,
         name, email, event_time FROM fresh)
SELECT ident AS auth_provider_id, outcome,
       CASE WHEN outcome = 'created' THEN name END AS name,
       CASE WHEN outcome = 'created' THEN email END AS email, event_time
FROM decided
UNION ALL
SELECT ident, 'existing', NULL, NULL, event_time FROM named WHERE existing
