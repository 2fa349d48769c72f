WITH gaps AS (
    SELECT export_id, conversation_uid, message_text,
        date_diff('microsecond',
            lag(conversation_datetime) OVER (PARTITION BY export_id, conversation_uid
                ORDER BY conversation_datetime ASC NULLS LAST, message_sequence),
            conversation_datetime) / 1e6 AS gap
    FROM clean_messages WHERE conversation_uid IS NOT NULL
)
SELECT export_id, conversation_uid, count(*) FILTER (WHERE gap <= 60) AS burst_message_count,
    count(*) FILTER (WHERE message_text <> '') AS total_messages,
    (count(*) FILTER (WHERE gap <= 60))::DOUBLE / nullif(count(*) FILTER (WHERE message_text <> ''), 0) AS burst_ratio,
    60::BIGINT AS burst_threshold_seconds
FROM gaps GROUP BY export_id, conversation_uid
