WITH p AS (SELECT DISTINCT * FROM message_feed WHERE kind = 'post')
SELECT event_id, conversation_ref, sender_email, sent_at,
    row_number() OVER w AS message_sequence,
    date_diff('microsecond', lag(sent_at) OVER w, sent_at) / 1e6 AS time_gap_seconds
FROM p WINDOW w AS (PARTITION BY conversation_ref ORDER BY sent_at ASC NULLS LAST, event_id)
