WITH hashed AS (SELECT export_id, row_num, (row_num - 1) // 10000 AS piece,
    sha256(row_num || '|' || coalesce(strlen(col1) || ':' || col1, '-') || '|' || coalesce(strlen(col2) || ':' || col2, '-')) AS hash FROM sequenced_records),
pieces AS (SELECT export_id, piece, count(*) AS n, sha256(string_agg(hash, '' ORDER BY row_num)) AS hash FROM hashed GROUP BY export_id, piece)
SELECT export_id, sum(n)::BIGINT AS records, count(*) AS pieces, sha256(string_agg(hash, '' ORDER BY piece)) AS manifest_hash
FROM pieces GROUP BY export_id
