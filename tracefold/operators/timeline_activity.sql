SELECT date_trunc('hour', conversation_datetime) AS hour, count(*) AS message_count
FROM clean_messages WHERE conversation_datetime IS NOT NULL GROUP BY 1 ORDER BY 1
