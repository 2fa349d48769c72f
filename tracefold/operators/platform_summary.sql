WITH manifest AS (SELECT DISTINCT export_id, source_platform FROM exports)
SELECT f.source_platform, count(DISTINCT c.export_id) AS exports,
    count(DISTINCT (c.export_id, c.conv_seq)) AS conversations, count(*) AS messages,
    (count(*) FILTER (WHERE c.message_status = 'deleted'))::DOUBLE / count(*) AS deleted_share,
    (count(*) FILTER (WHERE c.conversation_datetime IS NULL))::DOUBLE / count(*) AS undated_share
FROM clean_messages c LEFT JOIN manifest f USING (export_id) GROUP BY f.source_platform
