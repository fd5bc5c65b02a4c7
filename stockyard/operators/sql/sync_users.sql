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
  SELECT s.delivery_id, s.received_at, json_extract_string(d.body, '$.data.id') AS ident,
         json_extract_string(d.body, '$.type') AS type, d.body,
         epoch_ms(coalesce(TRY_CAST(json_extract_string(d.body, '$.timestamp') AS BIGINT), 0)) AS event_time,
         json_extract(d.body, '$.data.email_addresses[*]') AS emails
  FROM signup_events s JOIN decoded d ON d.delivery_id = s.delivery_id
  WHERE json_extract_string(d.body, '$.type') IN ('user.created', 'user.updated', 'user.deleted')
    AND coalesce(json_extract_string(d.body, '$.data.id'), '') <> ''),
deciding AS (
  SELECT *, CASE WHEN coalesce(json_extract_string(body, '$.data.first_name'), '') = ''
              THEN coalesce(nullif(json_extract_string(body, '$.data.last_name'), ''), 'User')
              ELSE json_extract_string(body, '$.data.first_name') || coalesce(' ' || json_extract_string(body, '$.data.last_name'), '') END AS new_name,
         CASE WHEN len(list_filter(emails, lambda x: json_extract_string(x, '$.verification.status') = 'verified')) > 0 THEN json_extract_string(list_filter(emails, lambda x: json_extract_string(x, '$.verification.status') = 'verified')[1], '$.email_address')
              ELSE json_extract_string(emails[1], '$.email_address') END AS new_email
  FROM acc QUALIFY row_number() OVER (PARTITION BY ident ORDER BY event_time DESC, received_at DESC, delivery_id DESC) = 1),
stored AS (
  SELECT * FROM users WHERE auth_provider = '${provider}' AND auth_provider_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY auth_provider_id ORDER BY id) = 1),
decided AS (
  SELECT d.*, s.id, s.name, s.email, coalesce(timezone('UTC', s.deleted_at), r.removed_at) AS deleted_at
  FROM deciding d LEFT JOIN stored s ON s.auth_provider_id = d.ident
  LEFT JOIN (SELECT ident, min(event_time) AS removed_at FROM acc WHERE type = 'user.deleted' GROUP BY 1) r ON r.ident = d.ident),
live AS (
  SELECT *, row_number() OVER (PARTITION BY new_email ORDER BY event_time, received_at, delivery_id) AS place
  FROM decided WHERE deleted_at IS NULL)
SELECT ident AS auth_provider_id, CASE WHEN id IS NULL THEN 'created' ELSE 'updated' END AS outcome, new_name AS name,
       CASE WHEN place = 1 AND new_email NOT IN (SELECT email FROM users WHERE email IS NOT NULL
                 AND id NOT IN (SELECT id FROM live WHERE id IS NOT NULL)) THEN new_email END AS email, deleted_at
FROM live
UNION ALL
SELECT ident, 'deleted', name, email, deleted_at FROM decided WHERE deleted_at IS NOT NULL AND id IS NOT NULL
