WITH terms AS (SELECT unnest(['see above', 'Q3', '山', 'automated notice']) AS term),
matters AS (SELECT DISTINCT export_id, matter_code FROM exports),
marked AS (SELECT m.*, matter_code, list_sort((SELECT coalesce(list(term), []) FROM terms WHERE contains(
    ' ' || array_to_string(regexp_extract_all(lower(message_text), '[\p{L}\p{Nd}][\p{L}\p{Nd}\p{M}]*'), ' ') || ' ', ' ' || lower(term) || ' '))) AS hit_terms
  FROM clean_messages m LEFT JOIN matters USING (export_id)),
blocks AS (SELECT export_id, conv_seq, bool_or(len(hit_terms) > 0) AS hit FROM marked GROUP BY export_id, conv_seq)
SELECT matter_code, row_number() OVER (PARTITION BY matter_code ORDER BY sha256('1:' || export_id || ':' || row_num)) AS draw_number,
  count(*) OVER (PARTITION BY matter_code) AS population, export_id, row_num, conversation_uid, sender_email, message_text
FROM marked JOIN blocks USING (export_id, conv_seq) WHERE NOT hit QUALIFY draw_number <= 400
