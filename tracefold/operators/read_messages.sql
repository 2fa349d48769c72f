SELECT export_id, row_num, conversation_uid, conversation_id, conversation_datetime, sender_email,
    message_text, message_len, has_deleted_in_conversation, message_sequence
FROM clean_messages
