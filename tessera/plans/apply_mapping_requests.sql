WITH accepted AS (
    SELECT r.* FROM mapping_requests r JOIN validate_mapping_requests v ON v.request_id = r.request_id
    WHERE v.error IS NULL
), newest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY batch_id ORDER BY submitted_at DESC, request_id DESC) AS rn FROM accepted
    ) WHERE rn = 1
)
SELECT DISTINCT batch_id, source_column, system_field FROM (
    SELECT m.batch_id, m.source_column, m.system_field FROM column_mappings m
    WHERE m.batch_id NOT IN (SELECT batch_id FROM newest)
    UNION ALL
    SELECT n.batch_id, u.m.source_column, u.m.system_field
    FROM newest n, unnest(n.mappings) AS u(m)
    WHERE u.m.system_field <> -1 AND u.m.source_column <> ''
)
