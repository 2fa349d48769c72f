SELECT export_id, row_num, conversation_uid, conversation_datetime, message_sequence,
    row_number() OVER (ORDER BY export_id, conversation_uid ASC NULLS LAST, conversation_datetime ASC NULLS LAST,
                       message_sequence, row_num) AS position
FROM clean_messages
