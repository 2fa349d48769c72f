SELECT export_id, conversation_uid, count(*) AS deleted_message_count,
    count(*) AS total_messages
FROM clean_messages WHERE message_status = 'deleted' AND conversation_uid IS NOT NULL
GROUP BY export_id, conversation_uid
ORDER BY deleted_message_count DESC, export_id, conversation_uid
