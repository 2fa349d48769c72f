-- The message table computed directly with window functions over each whole
-- export (DuckDB dialect).  Used as an independent statement of the rules.
WITH recs AS (
    SELECT DISTINCT export_id, ord, col1, col2 FROM export_rows
),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY export_id ORDER BY ord) AS row_num FROM recs
),
flagged AS (
    SELECT *,
        coalesce(regexp_full_match(
            CASE WHEN row_num = 1 AND starts_with(col1, chr(65279)) THEN substr(col1, 2) ELSE col1 END,
            'APD\p{Nd}+'), false) AS is_conv_start,
        coalesce(regexp_full_match(col1, '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}'), false) AS is_message
    FROM numbered
),
seq AS (
    SELECT *,
        sum(is_conv_start::INTEGER) OVER (
            PARTITION BY export_id ORDER BY row_num ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW
        )::BIGINT AS conv_seq
    FROM flagged
),
blocks AS (
    SELECT export_id, conv_seq,
        arg_min(CASE WHEN starts_with(col1, chr(65279)) THEN substr(col1, 2) ELSE col1 END, row_num)
            FILTER (WHERE is_conv_start) AS extraction_group_id,
        arg_min(col2, row_num) FILTER (WHERE col1 = 'Conversation Identifier:' AND col2 <> '') AS conversation_id,
        arg_min(col2, row_num) FILTER (WHERE col1 = 'Platform Call ID:' AND col2 <> '') AS platform_call_id,
        arg_min(col2, row_num) FILTER (WHERE col1 = 'Date and time:' AND col2 <> '') AS datetime_raw,
        coalesce(bool_or(is_message AND coalesce(col2, '') = '[Deleted Message]'), false) AS has_deleted
    FROM seq
    GROUP BY export_id, conv_seq
),
dated AS (
    SELECT *,
        regexp_extract(datetime_raw,
            '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{2})[ \t\n\r\f\v]+([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})[ \t\n\r\f\v]+([AaPp][Mm])$',
            ['mo', 'd', 'y', 'h', 'mi', 's', 'ap']) AS p
    FROM blocks
),
parsed AS (
    SELECT *,
        CASE WHEN p.mo <> ''
              AND TRY_CAST(p.h AS INTEGER) BETWEEN 1 AND 12 AND TRY_CAST(p.mi AS INTEGER) <= 59 AND TRY_CAST(p.s AS INTEGER) <= 59
              AND TRY_CAST(p.mo AS INTEGER) BETWEEN 1 AND 12 AND TRY_CAST(p.d AS INTEGER) BETWEEN 1 AND 31
        THEN try_strptime(
            printf('%02d/%02d/%04d %02d:%02d:%02d %s',
                   TRY_CAST(p.mo AS INTEGER), TRY_CAST(p.d AS INTEGER),
                   CASE WHEN TRY_CAST(p.y AS INTEGER) >= 69 THEN 1900 + TRY_CAST(p.y AS INTEGER) ELSE 2000 + TRY_CAST(p.y AS INTEGER) END,
                   TRY_CAST(p.h AS INTEGER), TRY_CAST(p.mi AS INTEGER), TRY_CAST(p.s AS INTEGER), upper(p.ap)),
            '%m/%d/%Y %I:%M:%S %p')
        END AS conversation_datetime
    FROM dated
)
SELECT
    s.export_id,
    b.extraction_group_id,
    b.extraction_group_id || '-' || s.conv_seq::VARCHAR AS conversation_uid,
    s.conv_seq AS conversation_block_id,
    b.conversation_id,
    coalesce(regexp_full_match(b.conversation_id,
        '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}'), false)
        AS conversation_id_is_uuid,
    b.platform_call_id,
    b.conversation_datetime,
    s.col1 AS sender_email,
    coalesce(s.col2, '') AS message_text,
    length(coalesce(s.col2, ''))::BIGINT AS message_len,
    CASE WHEN coalesce(s.col2, '') = '[Deleted Message]' THEN 'deleted' ELSE 'normal' END AS message_status,
    b.has_deleted AS has_deleted_in_conversation,
    row_number() OVER (PARTITION BY s.export_id, s.conv_seq ORDER BY s.row_num) AS message_sequence,
    s.row_num,
    s.conv_seq
FROM seq s
JOIN parsed b ON b.export_id = s.export_id AND b.conv_seq = s.conv_seq
WHERE s.is_message
