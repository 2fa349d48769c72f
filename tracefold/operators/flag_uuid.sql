SELECT export_id, conv_seq, conversation_id, conversation_id_is_uuid FROM block_attributes
