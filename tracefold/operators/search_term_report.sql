WITH terms AS (SELECT unnest(['see above', 'Q3', '山', 'automated notice']) AS term),
worded AS (SELECT *, ' ' || array_to_string(regexp_extract_all(lower(message_text), '[\p{L}\p{Nd}][\p{L}\p{Nd}\p{M}]*'), ' ') || ' ' AS words FROM clean_messages),
hits AS (SELECT term, w.*, count(*) OVER (PARTITION BY export_id, row_num) AS n FROM worded w JOIN terms ON contains(words, ' ' || lower(term) || ' ')),
sizes AS (SELECT export_id, conv_seq, count(*) AS size FROM clean_messages GROUP BY ALL),
blocks AS (SELECT term, count(*) AS conversations, sum(size)::BIGINT AS conversation_messages
  FROM (SELECT DISTINCT term, export_id, conv_seq FROM hits) JOIN sizes USING (export_id, conv_seq) GROUP BY term)
SELECT term, count(row_num) AS messages, count(*) FILTER (n = 1) AS unique_messages, coalesce(any_value(conversations), 0) AS conversations,
  coalesce(any_value(conversation_messages), 0) AS conversation_messages, count(DISTINCT sender_email) AS senders
FROM terms LEFT JOIN hits USING (term) LEFT JOIN blocks USING (term) GROUP BY term
