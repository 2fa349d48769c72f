WITH timed AS (SELECT m.sender_email, m.export_id, m.conv_seq, m.row_num, t.sent_at FROM clean_messages m JOIN sequenced_records r USING (export_id, row_num)
  JOIN (SELECT DISTINCT * FROM message_times WHERE sent_at IS NOT NULL) t ON t.export_id = r.export_id AND t.ord = r.ord),
counted AS (SELECT *, count(*) OVER (PARTITION BY sender_email) AS timed_messages, count(*) OVER (PARTITION BY sender_email ORDER BY epoch_us(sent_at)
  RANGE BETWEEN 86399999999 PRECEDING AND CURRENT ROW) AS held FROM timed),
peaks AS (SELECT DISTINCT ON (sender_email) sender_email, timed_messages, held AS peak_messages, sent_at AS peak_end FROM counted ORDER BY sender_email, held DESC, sent_at)
SELECT sender_email, timed_messages, peak_messages, min(sent_at) AS peak_start, peak_end, count(DISTINCT (export_id, conv_seq)) AS peak_conversations
FROM peaks JOIN timed USING (sender_email) WHERE sent_at <= peak_end AND sent_at > peak_end - INTERVAL 24 HOUR
GROUP BY sender_email, timed_messages, peak_messages, peak_end
