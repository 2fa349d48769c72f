SELECT s.export_id, s.row_num, s.conv_seq, b.extraction_group_id
FROM sequenced_records s JOIN block_attributes b USING (export_id, conv_seq)
