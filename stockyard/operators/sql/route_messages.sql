SELECT event_id, user_id, chat_id, session_type, message_id, event, timezone('UTC', received_at) AS received_at,
       CASE WHEN reply_to_message_id IS NOT NULL THEN 'reply'
            WHEN event IN ('start', 'next', 'skip', 'done', 'confirm', 'reject', 'cancel', 'restart', 'pause', 'resume')
              THEN 'command'
            WHEN event IS NOT NULL AND event <> '' THEN 'unknown_command'
            ELSE 'ignored' END AS route
FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY received_at, user_id, chat_id, session_type, event,
                                   input, ts, seq, message_id, reply_to_message_id) AS rn
      FROM draft_events) t
WHERE rn = 1
