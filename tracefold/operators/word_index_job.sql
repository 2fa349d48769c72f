WITH worded AS (SELECT export_id, row_num, regexp_extract_all(lower(message_text), '[\p{L}\p{Nd}][\p{L}\p{Nd}\p{M}]*') AS words FROM clean_messages),
placed AS (SELECT export_id, row_num, unnest(words) AS word, generate_subscripts(words, 1)::BIGINT AS position FROM worded)
SELECT word, export_id, row_num, list(position ORDER BY position) AS positions FROM placed GROUP BY word, export_id, row_num
