WITH times AS (SELECT DISTINCT * FROM message_times WHERE sent_at IS NOT NULL),
posts AS (SELECT DISTINCT * FROM message_feed WHERE kind = 'post'),
deleted AS (SELECT DISTINCT target_event_id AS event_id FROM message_feed WHERE kind = 'delete')
SELECT 'export' AS source, 'E' || m.export_id || '-' || m.row_num AS message_key, 'E' || m.export_id || '-' || m.conv_seq AS conversation_key,
  sender_email, coalesce(t.sent_at, conversation_datetime) AS sent_at,
  CASE WHEN t.sent_at IS NOT NULL THEN 'message' WHEN conversation_datetime IS NOT NULL THEN 'conversation' ELSE 'none' END AS time_basis,
  message_text, message_status = 'deleted' AS is_deleted
FROM clean_messages m JOIN sequenced_records r USING (export_id, row_num) LEFT JOIN times t ON t.export_id = r.export_id AND t.ord = r.ord
UNION ALL
SELECT 'capture', 'C' || event_id, 'C' || conversation_ref, sender_email, sent_at,
  CASE WHEN sent_at IS NULL THEN 'none' ELSE 'message' END, coalesce(message_text, ''), event_id IN (SELECT event_id FROM deleted WHERE event_id IS NOT NULL)
FROM posts
