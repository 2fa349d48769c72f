WITH p AS (
    SELECT sender_email, count(*) FILTER (WHERE message_text <> '') AS message_count,
        count(DISTINCT (export_id, conversation_uid)) FILTER (WHERE conversation_uid IS NOT NULL) AS conversations_involved
    FROM clean_messages GROUP BY sender_email
)
SELECT row_number() OVER (ORDER BY message_count DESC, sender_email) AS rank, sender_email, message_count,
    conversations_involved
FROM p ORDER BY rank LIMIT 10
