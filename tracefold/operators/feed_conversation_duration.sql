WITH ev AS (SELECT DISTINCT * FROM message_feed),
dels AS (SELECT DISTINCT target_event_id AS event_id FROM ev WHERE kind = 'delete' AND target_event_id IS NOT NULL),
p AS (SELECT e.*, d.event_id IS NOT NULL AS is_deleted FROM ev e LEFT JOIN dels d USING (event_id) WHERE e.kind = 'post')
SELECT conversation_ref, min(sent_at) AS conversation_start, max(sent_at) AS conversation_end,
    date_diff('microsecond', min(sent_at), max(sent_at)) / 1e6 AS conversation_duration_seconds,
    count(*) AS message_count, count(DISTINCT sender_email) AS participant_count, bool_or(is_deleted) AS has_deleted
FROM p GROUP BY conversation_ref
