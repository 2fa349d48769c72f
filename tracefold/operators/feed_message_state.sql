WITH ev AS (SELECT DISTINCT * FROM message_feed),
dels AS (
    SELECT target_event_id AS event_id, min(sent_at) AS deleted_at FROM ev
    WHERE kind = 'delete' AND target_event_id IS NOT NULL GROUP BY target_event_id
)
SELECT p.event_id, p.conversation_ref, p.sender_email, p.sent_at, p.message_text,
    d.event_id IS NOT NULL AS is_deleted, d.deleted_at
FROM ev p LEFT JOIN dels d USING (event_id) WHERE p.kind = 'post'
