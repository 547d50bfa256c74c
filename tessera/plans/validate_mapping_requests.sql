WITH e AS (
    SELECT r.request_id, r.batch_id, u.m.source_column AS source_column, u.m.system_field AS system_field
    FROM mapping_requests r, unnest(r.mappings) AS u(m)
), checks AS (
    SELECT e.request_id,
        bool_or(e.source_column IS NULL OR e.source_column = '' OR NOT EXISTS (
            SELECT 1 FROM batch_columns c WHERE c.batch_id = e.batch_id AND lower(c.source_name) = lower(e.source_column))) AS unknown_column,
        count(lower(e.source_column)) > count(DISTINCT lower(e.source_column)) AS duplicate_column,
        count(e.system_field) FILTER (WHERE e.system_field <> -1)
            > count(DISTINCT e.system_field) FILTER (WHERE e.system_field <> -1) AS duplicate_field,
        bool_or(e.system_field IS NULL OR e.system_field < -1 OR e.system_field > 12) AS undefined_field
    FROM e GROUP BY e.request_id
)
SELECT r.request_id, r.batch_id,
    CASE
        WHEN len(r.mappings) = 0 THEN 'empty'
        WHEN r.batch_id NOT IN (SELECT batch_id FROM upload_batches) THEN 'unknown_batch'
        WHEN c.unknown_column THEN 'unknown_column'
        WHEN c.duplicate_column THEN 'duplicate_column'
        WHEN c.duplicate_field THEN 'duplicate_field'
        WHEN c.undefined_field THEN 'undefined_field'
    END AS error
FROM mapping_requests r LEFT JOIN checks c ON c.request_id = r.request_id
