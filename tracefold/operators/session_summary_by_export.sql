WITH timed AS (SELECT m.*, t.sent_at FROM clean_messages m JOIN sequenced_records r USING (export_id, row_num)
  JOIN (SELECT DISTINCT * FROM message_times WHERE sent_at IS NOT NULL) t ON t.export_id = r.export_id AND t.ord = r.ord),
gaps AS (SELECT *, sent_at - lag(sent_at) OVER (PARTITION BY export_id, conv_seq ORDER BY sent_at, row_num) AS gap FROM timed),
runs AS (SELECT *, sum(CASE WHEN gap <= INTERVAL 1800 SECOND THEN 0 ELSE 1 END) OVER (PARTITION BY export_id, conv_seq ORDER BY sent_at, row_num) AS run FROM gaps)
SELECT export_id, conv_seq, run::BIGINT AS session_number, any_value(conversation_uid) AS conversation_uid,
  min(sent_at) AS session_start, max(sent_at) AS session_end, (epoch_us(max(sent_at)) - epoch_us(min(sent_at))) / 1e6 AS duration_seconds,
  count(*) AS message_count, count(DISTINCT sender_email) AS sender_count, count(*) FILTER (message_status = 'deleted') AS deleted_count
FROM runs GROUP BY export_id, conv_seq, run
