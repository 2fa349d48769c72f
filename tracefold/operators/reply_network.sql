WITH timed AS (SELECT m.*, t.sent_at FROM clean_messages m JOIN sequenced_records r USING (export_id, row_num)
  LEFT JOIN (SELECT DISTINCT * FROM message_times) t ON t.export_id = r.export_id AND t.ord = r.ord),
pairs AS (SELECT a.export_id, a.conv_seq, a.sender_email, b.sender_email AS answered_email, (epoch_us(a.sent_at) - epoch_us(b.sent_at)) / 1e6 AS delay
  FROM timed a JOIN timed b ON a.export_id = b.export_id AND a.conv_seq = b.conv_seq AND a.message_sequence = b.message_sequence + 1
  WHERE a.sender_email != b.sender_email)
SELECT sender_email, answered_email, count(*) AS replies, count(DISTINCT (export_id, conv_seq)) AS conversations,
  count(delay) AS timed_replies, median(delay) AS median_reply_seconds
FROM pairs GROUP BY sender_email, answered_email
