-- The field that columns of the same name were mapped to most often; each field once per batch.
WITH votes AS (
    SELECT lower(source_column) AS name, system_field, count(*) AS votes FROM column_mappings
    WHERE system_field BETWEEN 0 AND 12 GROUP BY ALL
), best AS (
    SELECT * FROM votes QUALIFY row_number() OVER (PARTITION BY name ORDER BY votes DESC, system_field) = 1
), asked AS (
    SELECT c.column_id, c.batch_id, c.source_name, b.system_field, b.votes,
           row_number() OVER (PARTITION BY c.batch_id, b.system_field
                              ORDER BY b.votes DESC, c.source_name, c.column_id) AS place
    FROM batch_columns c LEFT JOIN best b ON b.name = lower(c.source_name)
    WHERE c.batch_id IN (SELECT batch_id FROM upload_batches WHERE status = 'Pending')
)
SELECT column_id, batch_id, source_name,
       CASE WHEN place = 1 THEN system_field END AS suggested_field,
       CASE WHEN place = 1 AND system_field IS NOT NULL THEN votes ELSE 0 END AS votes
FROM asked
