SELECT export_id, row_num, is_conv_start, conv_seq FROM sequenced_records
