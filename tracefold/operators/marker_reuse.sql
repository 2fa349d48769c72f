SELECT s.export_id, b.extraction_group_id, count(*) AS block_count,
    min(s.conv_seq) AS first_conv_seq, max(s.conv_seq) AS last_conv_seq
FROM sequenced_records s JOIN block_attributes b USING (export_id, conv_seq)
WHERE s.is_conv_start GROUP BY s.export_id, b.extraction_group_id
