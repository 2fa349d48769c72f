SELECT export_id, row_num,
    nullif(CASE WHEN row_num = 1 AND starts_with(col1, chr(65279)) THEN substr(col1, 2) ELSE col1 END, '') AS col1,
    nullif(col2, '') AS col2
FROM sequenced_records
