SELECT export_id, conversation_uid, count(*) FILTER (WHERE message_text <> '') AS message_count,
    count(DISTINCT sender_email) AS participant_count, bool_or(has_deleted_in_conversation) AS has_deleted
FROM clean_messages WHERE conversation_uid IS NOT NULL GROUP BY export_id, conversation_uid
ORDER BY message_count DESC, export_id, conversation_uid
