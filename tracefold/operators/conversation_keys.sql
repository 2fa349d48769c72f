SELECT export_id, row_num, conversation_block_id, conversation_uid FROM clean_messages
