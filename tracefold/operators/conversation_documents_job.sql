WITH times AS (SELECT DISTINCT * FROM message_times WHERE sent_at IS NOT NULL),
timed AS (SELECT m.*, t.sent_at FROM clean_messages m JOIN sequenced_records r USING (export_id, row_num)
  LEFT JOIN times t ON t.export_id = r.export_id AND t.ord = r.ord),
dated AS (SELECT *, coalesce(last_value(sent_at IGNORE NULLS) OVER (PARTITION BY export_id, conv_seq ORDER BY row_num), conversation_datetime)::DATE AS day FROM timed)
SELECT export_id, conv_seq, day, any_value(conversation_uid) AS conversation_uid, count(*) AS messages,
  count(*) FILTER (message_status = 'deleted') AS deleted_messages, list_sort(list(DISTINCT sender_email)) AS participants, min(row_num) AS first_row_num,
  string_agg(coalesce(strftime(sent_at, '%Y-%m-%d %H:%M:%S'), 'no time') || ' ' || sender_email || ': ' || message_text, chr(10) ORDER BY row_num) AS body
FROM dated GROUP BY export_id, conv_seq, day
