WITH deletions AS (SELECT DISTINCT event_id, target_event_id, conversation_ref, sender_email, sent_at FROM message_feed
  WHERE kind = 'delete' AND sender_email IS NOT NULL AND sent_at IS NOT NULL),
gaps AS (SELECT *, sent_at - lag(sent_at) OVER (PARTITION BY sender_email ORDER BY sent_at, event_id) AS gap FROM deletions),
runs AS (SELECT *, sum(CASE WHEN gap <= INTERVAL 3600 SECOND THEN 0 ELSE 1 END) OVER (PARTITION BY sender_email ORDER BY sent_at, event_id) AS run FROM gaps)
SELECT sender_email, min(sent_at) AS episode_start, max(sent_at) AS episode_end, count(*) AS deletions,
  count(DISTINCT target_event_id) FILTER (target_event_id IN (SELECT event_id FROM message_feed WHERE kind = 'post')) AS deleted_posts,
  count(DISTINCT conversation_ref) AS conversations
FROM runs GROUP BY sender_email, run HAVING count(*) >= 2
