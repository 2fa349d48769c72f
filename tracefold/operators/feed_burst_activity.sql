WITH p AS (SELECT DISTINCT * FROM message_feed WHERE kind = 'post'),
g AS (
    SELECT conversation_ref,
        date_diff('microsecond', lag(sent_at) OVER (PARTITION BY conversation_ref ORDER BY sent_at ASC NULLS LAST, event_id),
                  sent_at) / 1e6 AS gap
    FROM p
)
SELECT conversation_ref, count(*) FILTER (WHERE gap <= 60) AS burst_message_count, count(*) AS total_messages,
    (count(*) FILTER (WHERE gap <= 60))::DOUBLE / count(*) AS burst_ratio, 60::BIGINT AS burst_threshold_seconds
FROM g GROUP BY conversation_ref
