SELECT export_id, conversation_uid, min(conversation_datetime) AS conversation_start,
    max(conversation_datetime) AS conversation_end,
    count(*) FILTER (WHERE message_text <> '') AS message_count,
    count(DISTINCT sender_email) AS participant_count, bool_or(has_deleted_in_conversation) AS has_deleted,
    date_diff('microsecond', min(conversation_datetime), max(conversation_datetime)) / 1e6
        AS conversation_duration_seconds
FROM clean_messages WHERE conversation_uid IS NOT NULL GROUP BY export_id, conversation_uid
