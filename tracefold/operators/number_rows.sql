SELECT export_id, ord, row_num, col1, col2 FROM sequenced_records
