SELECT export_id, row_num, conv_seq, has_deleted_in_conversation FROM clean_messages
