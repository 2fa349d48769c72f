SELECT d.export_id, d.row_num, d.conversation_uid, d.sender_email,
    p.sender_email AS prev_sender, p.message_text AS prev_text,
    n.sender_email AS next_sender, n.message_text AS next_text
FROM clean_messages d
LEFT JOIN clean_messages p ON p.export_id = d.export_id AND p.conv_seq = d.conv_seq
    AND p.message_sequence = d.message_sequence - 1
LEFT JOIN clean_messages n ON n.export_id = d.export_id AND n.conv_seq = d.conv_seq
    AND n.message_sequence = d.message_sequence + 1
WHERE d.message_status = 'deleted'
