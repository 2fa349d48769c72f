SELECT export_id, row_num, conv_seq, col1 AS sender_email, coalesce(col2, '') AS message_text
FROM sequenced_records WHERE is_message
