SELECT export_id, row_num, message_text, message_status FROM clean_messages
