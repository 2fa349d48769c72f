-- One row per block of sequenced_records: marker, first usable metadata
-- values, parsed date, identifier flag and counts (DuckDB dialect).
WITH blocks AS (
    SELECT export_id, conv_seq,
        arg_min(CASE WHEN starts_with(col1, chr(65279)) THEN substr(col1, 2) ELSE col1 END, row_num)
            FILTER (WHERE is_conv_start) AS extraction_group_id,
        arg_min(col2, row_num) FILTER (WHERE col1 = 'Conversation Identifier:' AND col2 <> '') AS conversation_id,
        arg_min(col2, row_num) FILTER (WHERE col1 = 'Platform Call ID:' AND col2 <> '') AS platform_call_id,
        arg_min(col2, row_num) FILTER (WHERE col1 = 'Date and time:' AND col2 <> '') AS datetime_raw,
        count(*) FILTER (WHERE is_message) AS message_count,
        count(*) AS record_count,
        min(row_num) AS first_row_num,
        max(row_num) AS last_row_num,
        min(row_num) FILTER (WHERE is_message) AS first_message_row_num
    FROM sequenced_records
    GROUP BY export_id, conv_seq
),
dated AS (
    SELECT *,
        regexp_extract(datetime_raw,
            '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{2})[ \t\n\r\f\v]+([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})[ \t\n\r\f\v]+([AaPp][Mm])$',
            ['mo', 'd', 'y', 'h', 'mi', 's', 'ap']) AS p
    FROM blocks
)
SELECT export_id, conv_seq, extraction_group_id, conversation_id, platform_call_id, datetime_raw,
    CASE WHEN p.mo <> ''
          AND TRY_CAST(p.h AS INTEGER) BETWEEN 1 AND 12 AND TRY_CAST(p.mi AS INTEGER) <= 59
          AND TRY_CAST(p.s AS INTEGER) <= 59 AND TRY_CAST(p.mo AS INTEGER) BETWEEN 1 AND 12
          AND TRY_CAST(p.d AS INTEGER) BETWEEN 1 AND 31
    THEN try_strptime(
        printf('%02d/%02d/%04d %02d:%02d:%02d %s',
               TRY_CAST(p.mo AS INTEGER), TRY_CAST(p.d AS INTEGER),
               CASE WHEN TRY_CAST(p.y AS INTEGER) >= 69 THEN 1900 + TRY_CAST(p.y AS INTEGER)
                    ELSE 2000 + TRY_CAST(p.y AS INTEGER) END,
               TRY_CAST(p.h AS INTEGER), TRY_CAST(p.mi AS INTEGER), TRY_CAST(p.s AS INTEGER), upper(p.ap)),
        '%m/%d/%Y %I:%M:%S %p')
    END AS conversation_datetime,
    coalesce(regexp_full_match(conversation_id,
        '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}'), false)
        AS conversation_id_is_uuid,
    message_count, record_count, first_row_num, last_row_num, first_message_row_num
FROM dated
