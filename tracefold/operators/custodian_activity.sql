WITH manifest AS (SELECT DISTINCT export_id, custodian_email FROM exports)
SELECT f.custodian_email, count(DISTINCT c.export_id) AS exports,
    count(DISTINCT (c.export_id, c.conv_seq)) AS conversations, count(*) AS messages,
    count(*) FILTER (WHERE c.message_status = 'deleted') AS deleted_messages,
    count(DISTINCT c.sender_email) AS senders
FROM clean_messages c LEFT JOIN manifest f USING (export_id) GROUP BY f.custodian_email
