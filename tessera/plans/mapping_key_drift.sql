WITH keys AS (
    SELECT r.batch_id, r.row_id, unnest(json_keys(r.row_json)) AS k FROM upload_rows r
), per_mapping AS (
    SELECT m.mapping_id,
        count(DISTINCT k.row_id) FILTER (WHERE k.k = m.source_column) AS rows_with_key,
        count(DISTINCT k.row_id) FILTER (WHERE lower(k.k) = lower(m.source_column)) AS rows_with_key_ignoring_case
    FROM column_mappings m LEFT JOIN keys k ON k.batch_id = m.batch_id
    GROUP BY m.mapping_id
), totals AS (
    SELECT batch_id, count(*) AS n FROM upload_rows GROUP BY batch_id
)
SELECT m.mapping_id, m.batch_id, m.source_column, m.system_field,
    coalesce(t.n, 0)::BIGINT AS rows,
    coalesce(p.rows_with_key, 0)::BIGINT AS rows_with_key,
    coalesce(p.rows_with_key_ignoring_case, 0)::BIGINT AS rows_with_key_ignoring_case,
    (coalesce(t.n, 0) > 0 AND coalesce(p.rows_with_key, 0) = 0) AS drifted
FROM column_mappings m
LEFT JOIN per_mapping p ON p.mapping_id = m.mapping_id
LEFT JOIN totals t ON t.batch_id = m.batch_id
