WITH p AS (SELECT DISTINCT * FROM message_feed WHERE kind = 'post' AND sent_at IS NOT NULL),
g AS (
    SELECT *, CASE WHEN lag(sent_at) OVER w IS NULL
                     OR date_diff('microsecond', lag(sent_at) OVER w, sent_at) > 1800000000 THEN 1 ELSE 0 END AS is_start
    FROM p WINDOW w AS (PARTITION BY conversation_ref ORDER BY sent_at, event_id)
),
s AS (
    SELECT *, sum(is_start) OVER (PARTITION BY conversation_ref ORDER BY sent_at, event_id
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session_no
    FROM g
)
SELECT conversation_ref, min(sent_at) AS session_start, max(sent_at) AS session_end, count(*) AS posts,
    count(DISTINCT sender_email) AS senders
FROM s GROUP BY conversation_ref, session_no
