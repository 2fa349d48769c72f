WITH ev AS (SELECT DISTINCT * FROM message_feed WHERE sent_at IS NOT NULL)
SELECT event_id, kind, conversation_ref, sent_at, received_at,
    date_diff('microsecond', sent_at, received_at) / 1e6 AS delay_seconds
FROM ev WHERE date_diff('microsecond', sent_at, received_at) > 3600000000
