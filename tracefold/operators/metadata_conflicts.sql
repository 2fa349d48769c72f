WITH meta AS (
    SELECT export_id, conv_seq, row_num, col1 AS metadata_key, col2 AS value FROM sequenced_records
    WHERE col1 IN ('Conversation Identifier:', 'Platform Call ID:', 'Date and time:') AND col2 <> ''
)
SELECT export_id, conv_seq, metadata_key, list(value ORDER BY row_num) AS block_values,
    arg_min(value, row_num) AS kept_value
FROM meta GROUP BY export_id, conv_seq, metadata_key HAVING count(DISTINCT value) >= 2
