SELECT export_id, ord, count(*) AS copies, any_value(col1) AS col1, any_value(col2) AS col2
FROM export_rows GROUP BY export_id, ord HAVING count(*) > 1
