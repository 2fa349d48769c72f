SELECT export_id, conv_seq, extraction_group_id || '-' || conv_seq::VARCHAR AS conversation_uid,
    datetime_raw, message_count
FROM block_attributes
WHERE message_count > 0 AND datetime_raw IS NOT NULL AND conversation_datetime IS NULL
