SELECT export_id, row_num, conversation_uid, conv_seq, sender_email, message_text,
    message_status, message_sequence
FROM clean_messages
