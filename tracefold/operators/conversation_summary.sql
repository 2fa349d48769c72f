SELECT export_id, conv_seq, any_value(extraction_group_id) AS extraction_group_id,
    any_value(conversation_uid) AS conversation_uid, any_value(conversation_id) AS conversation_id,
    any_value(platform_call_id) AS platform_call_id, any_value(conversation_datetime) AS conversation_datetime,
    count(*) AS message_count, list_sort(list_distinct(list(sender_email))) AS participants,
    count(*) FILTER (WHERE message_status = 'deleted') AS deleted_count,
    count(*) FILTER (WHERE message_status = 'deleted') > 0 AS has_deleted_messages
FROM clean_messages GROUP BY export_id, conv_seq
