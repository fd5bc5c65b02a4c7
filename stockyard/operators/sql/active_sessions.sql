WITH w AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY received_at) AS rn FROM draft_events) t
  WHERE rn = 1),
s AS (
  SELECT user_id, session_type,
         arg_max(chat_id, (received_at, event_id)) AS chat_id,
         timezone('UTC', min(received_at)) AS created_at,
         timezone('UTC', max(received_at)) AS updated_at,
         timezone('UTC', max(received_at)) + INTERVAL 24 HOUR AS expires_at
  FROM w GROUP BY user_id, session_type)
SELECT * FROM s WHERE expires_at > timezone('UTC', ${as_of})
