WITH meta AS (
    SELECT export_id, conv_seq, row_num, col1 AS metadata_key, col2 AS value FROM sequenced_records
    WHERE col1 IN ('Conversation Identifier:', 'Platform Call ID:', 'Date and time:') AND col2 <> ''
)
SELECT m.export_id, m.conv_seq, m.metadata_key, min(b.first_message_row_num) AS first_message_row_num,
    min(m.row_num) AS late_row_num, arg_min(m.value, m.row_num) AS late_value
FROM meta m JOIN block_attributes b USING (export_id, conv_seq)
WHERE b.message_count > 0 AND m.row_num > b.first_message_row_num
GROUP BY m.export_id, m.conv_seq, m.metadata_key
