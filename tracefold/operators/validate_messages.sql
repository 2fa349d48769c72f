SELECT []::VARCHAR[] AS missing_columns,
    count(*) FILTER (WHERE sender_email IS NULL) AS null_senders,
    count(*) FILTER (WHERE message_sequence < 1) AS bad_sequences,
    count(*) FILTER (WHERE sender_email IS NULL) = 0 AND count(*) FILTER (WHERE message_sequence < 1) = 0 AS passed
FROM clean_messages
