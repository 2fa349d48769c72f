SELECT sender_email, min(conversation_datetime) AS first_seen, max(conversation_datetime) AS last_seen,
    count(DISTINCT export_id) AS exports, count(*) AS messages
FROM clean_messages GROUP BY sender_email
