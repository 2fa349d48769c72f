SELECT m.export_id, count(*) AS messages,
    count(*) FILTER (WHERE r.col1 = m.sender_email AND coalesce(r.col2, '') = m.message_text) AS traced,
    count(*) - count(*) FILTER (WHERE r.col1 = m.sender_email AND coalesce(r.col2, '') = m.message_text) AS untraced
FROM clean_messages m LEFT JOIN sequenced_records r USING (export_id, row_num)
GROUP BY m.export_id
