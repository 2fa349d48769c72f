SELECT export_id, row_num, conversation_uid, sender_email, conversation_datetime, message_sequence,
    message_status,
    CASE WHEN conversation_uid IS NULL THEN NULL ELSE
        date_diff('microsecond',
            lag(conversation_datetime) OVER (PARTITION BY export_id, conversation_uid
                ORDER BY conversation_datetime ASC NULLS LAST, message_sequence),
            conversation_datetime) / 1e6 END AS time_gap_seconds
FROM clean_messages
