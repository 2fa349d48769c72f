WITH listed AS (SELECT sender_email FROM clean_messages WHERE message_text != '' GROUP BY sender_email ORDER BY count(*) DESC, sender_email LIMIT 10),
members AS (SELECT DISTINCT export_id, conversation_uid, sender_email FROM clean_messages WHERE conversation_uid IS NOT NULL)
SELECT a.sender_email AS listed_sender, b.sender_email AS other_sender, count(*) AS shared_conversations
FROM members a JOIN members b USING (export_id, conversation_uid)
WHERE a.sender_email IN (SELECT sender_email FROM listed) AND a.sender_email != b.sender_email GROUP BY ALL
