WITH manifest AS (
    SELECT DISTINCT export_id, file_name, custodian_email, source_platform, matter_code FROM exports
),
recs AS (SELECT export_id, count(*) AS records, max(conv_seq) AS blocks FROM sequenced_records GROUP BY export_id),
msgs AS (
    SELECT export_id, count(*) AS messages, count(*) FILTER (WHERE message_status = 'deleted') AS deleted_messages,
        count(DISTINCT sender_email) AS senders, min(conversation_datetime) AS first_datetime,
        max(conversation_datetime) AS last_datetime
    FROM clean_messages GROUP BY export_id
)
SELECT r.export_id, f.file_name, f.custodian_email, f.source_platform, f.matter_code, r.records, r.blocks,
    coalesce(m.messages, 0) AS messages, coalesce(m.deleted_messages, 0) AS deleted_messages,
    coalesce(m.senders, 0) AS senders, m.first_datetime, m.last_datetime
FROM recs r LEFT JOIN manifest f USING (export_id) LEFT JOIN msgs m USING (export_id)
