SELECT export_id, row_num, ord, previous_ord, ord - previous_ord - 1 AS skipped
FROM (
    SELECT export_id, row_num, ord,
        lag(ord) OVER (PARTITION BY export_id ORDER BY row_num) AS previous_ord
    FROM sequenced_records
)
WHERE ord - previous_ord > 1
