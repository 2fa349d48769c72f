SELECT export_id, row_num, conv_seq, col1, col2,
    CASE WHEN is_conv_start THEN 'marker'
         WHEN col1 IN ('Conversation Identifier:', 'Platform Call ID:', 'Date and time:') THEN 'metadata'
         ELSE 'other' END AS record_kind
FROM sequenced_records WHERE NOT is_message
