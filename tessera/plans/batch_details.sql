SELECT b.batch_id, b.dataset_id, d.name AS dataset_name, d.owner_id, b.source_filename, b.total_rows, b.status,
    b.error_message, b.created_at, b.updated_at, coalesce(c.columns, []) AS columns
FROM upload_batches b
JOIN datasets d ON d.dataset_id = b.dataset_id AND d.owner_id IS NOT NULL
LEFT JOIN batch_columns_nested c ON c.batch_id = b.batch_id
