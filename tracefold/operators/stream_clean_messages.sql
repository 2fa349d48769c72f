SELECT export_id, row_num, conv_seq, conversation_uid, conversation_datetime, sender_email,
    message_text, message_status, message_sequence
FROM clean_messages
