WITH timed AS (SELECT m.sender_email, m.export_id, m.conv_seq, m.row_num, t.sent_at FROM clean_messages m JOIN sequenced_records r USING (export_id, row_num)
  JOIN (SELECT DISTINCT * FROM message_times WHERE sent_at IS NOT NULL) t ON t.export_id = r.export_id AND t.ord = r.ord),
gaps AS (SELECT *, sent_at - lag(sent_at) OVER (PARTITION BY sender_email, export_id, conv_seq ORDER BY sent_at, row_num) AS gap FROM timed),
runs AS (SELECT *, sum(CASE WHEN gap <= INTERVAL 1800 SECOND THEN 0 ELSE 1 END) OVER (PARTITION BY sender_email, export_id, conv_seq ORDER BY sent_at, row_num) AS run FROM gaps),
sessions AS (SELECT sender_email, export_id, conv_seq, min(sent_at) AS session_start, max(sent_at) AS session_end FROM runs GROUP BY sender_email, export_id, conv_seq, run)
SELECT a.sender_email, a.export_id, a.conv_seq, a.session_start, b.export_id AS other_export_id, b.conv_seq AS other_conv_seq,
  b.session_start AS other_session_start, greatest(a.session_start, b.session_start) AS overlap_start, least(a.session_end, b.session_end) AS overlap_end
FROM sessions a JOIN sessions b ON a.sender_email = b.sender_email AND a.session_start <= b.session_end AND b.session_start <= a.session_end
  AND (a.export_id < b.export_id OR a.export_id = b.export_id AND a.conv_seq < b.conv_seq)
