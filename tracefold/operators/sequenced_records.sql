-- Distinct records numbered per export by ord, with block starts, running
-- block numbers and the message flag (DuckDB dialect).
WITH recs AS (
    SELECT DISTINCT export_id, ord, col1, col2 FROM export_rows
),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY export_id ORDER BY ord) AS row_num FROM recs
),
flagged AS (
    SELECT *,
        coalesce(regexp_full_match(
            CASE WHEN row_num = 1 AND starts_with(col1, chr(65279)) THEN substr(col1, 2) ELSE col1 END,
            'APD\p{Nd}+'), false) AS is_conv_start,
        coalesce(regexp_full_match(col1, '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}'), false) AS is_message
    FROM numbered
)
SELECT export_id, ord, col1, col2, row_num, is_conv_start,
    sum(is_conv_start::INTEGER) OVER (
        PARTITION BY export_id ORDER BY row_num ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW
    )::BIGINT AS conv_seq,
    is_message
FROM flagged
