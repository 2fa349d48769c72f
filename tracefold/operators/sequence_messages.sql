SELECT export_id, row_num, conv_seq, message_sequence FROM clean_messages
