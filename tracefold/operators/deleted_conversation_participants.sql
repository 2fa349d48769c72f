SELECT export_id, conv_seq, any_value(conversation_uid) AS conversation_uid,
    any_value(conversation_datetime) AS conversation_datetime, count(*) AS message_count,
    count(*) FILTER (WHERE message_status = 'deleted') AS deleted_count,
    list_sort(list_distinct(list(sender_email))) AS participants
FROM clean_messages GROUP BY export_id, conv_seq
HAVING count(*) FILTER (WHERE message_status = 'deleted') > 0
