WITH s AS (SELECT export_id, conv_seq, count(*) AS n FROM clean_messages GROUP BY export_id, conv_seq)
SELECT export_id, count(*) AS conversations, sum(n)::BIGINT AS messages FROM s GROUP BY export_id
UNION ALL
SELECT NULL, count(*), coalesce(sum(n), 0)::BIGINT FROM s
