SELECT export_id, row_num, conversation_uid, sender_email, message_text
FROM clean_messages
WHERE message_text IN ('NA', 'N/A', 'n/a', 'None', 'null', 'NULL', 'NaN', 'nan', '-NaN', '-nan',
    '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN')
