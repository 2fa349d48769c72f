SELECT export_id, conv_seq, conversation_id, platform_call_id, datetime_raw FROM block_attributes
