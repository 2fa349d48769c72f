SELECT export_id, sender_email, count(*) FILTER (WHERE message_text <> '') AS message_count,
    count(DISTINCT conversation_uid) AS conversations_involved,
    count(*) FILTER (WHERE message_status = 'deleted') AS deleted_messages
FROM clean_messages GROUP BY export_id, sender_email
