WITH ev AS (SELECT DISTINCT * FROM message_feed WHERE sent_at IS NOT NULL)
SELECT date_trunc('hour', sent_at) AS hour, count(*) FILTER (WHERE kind = 'post') AS posts,
    count(*) FILTER (WHERE kind = 'delete') AS deletions
FROM ev GROUP BY 1
