SELECT 'user_datasets' AS kind, owner_id AS subject_id, count(*)::BIGINT AS used, 2 AS limit_value, count(*) > 2 AS over
FROM datasets WHERE owner_id IS NOT NULL GROUP BY owner_id HAVING count(*) >= 2
UNION ALL
SELECT 'dataset_batches', dataset_id, count(*)::BIGINT, 5, count(*) > 5
FROM upload_batches GROUP BY dataset_id HAVING count(*) >= 5
