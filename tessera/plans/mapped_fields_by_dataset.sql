SELECT b.dataset_id, list_sort(list(DISTINCT m.system_field)) AS fields
FROM column_mappings m JOIN upload_batches b ON b.batch_id = m.batch_id
GROUP BY b.dataset_id
