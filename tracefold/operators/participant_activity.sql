SELECT sender_email, count(*) FILTER (WHERE message_text <> '') AS message_count,
    count(DISTINCT (export_id, conversation_uid)) FILTER (WHERE conversation_uid IS NOT NULL) AS conversations_involved
FROM clean_messages GROUP BY sender_email ORDER BY message_count DESC, sender_email
