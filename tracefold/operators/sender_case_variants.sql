SELECT lower(sender_email) AS sender_folded,
    list_sort(list_distinct(list(sender_email))) AS variants, count(*) AS message_count
FROM clean_messages GROUP BY 1 HAVING count(DISTINCT sender_email) >= 2
