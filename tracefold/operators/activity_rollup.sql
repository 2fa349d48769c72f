WITH manifest AS (SELECT DISTINCT export_id, matter_code FROM exports),
m AS (
    SELECT f.matter_code, c.export_id, c.conversation_datetime::DATE AS day, c.message_status
    FROM clean_messages c LEFT JOIN manifest f USING (export_id)
)
SELECT (3 - GROUPING(matter_code) - GROUPING(export_id) - GROUPING(day))::BIGINT AS level,
    matter_code, export_id, day, count(*) AS messages,
    count(*) FILTER (WHERE message_status = 'deleted') AS deleted_messages
FROM m GROUP BY ROLLUP (matter_code, export_id, day)
