SELECT 'clean_messages' AS table_name, count(*) AS row_count FROM clean_messages
UNION ALL
SELECT 'conversation_summary', count(DISTINCT (export_id, conv_seq)) FROM clean_messages
