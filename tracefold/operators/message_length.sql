SELECT export_id, row_num, message_len FROM clean_messages
