SELECT export_id, conv_seq, datetime_raw, conversation_datetime FROM block_attributes
