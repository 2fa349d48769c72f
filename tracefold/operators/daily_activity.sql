SELECT conversation_datetime::DATE AS day, count(*) AS messages,
    count(DISTINCT (export_id, conv_seq)) AS conversations,
    count(*) FILTER (WHERE message_status = 'deleted') AS deleted_messages
FROM clean_messages WHERE conversation_datetime IS NOT NULL GROUP BY 1
