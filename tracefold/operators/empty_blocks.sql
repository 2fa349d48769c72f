SELECT export_id, conv_seq, extraction_group_id, record_count, first_row_num, last_row_num
FROM block_attributes WHERE message_count = 0
