SELECT DISTINCT * FROM (
    SELECT 'orphan' AS kind, 'upload_batches' AS table_name, batch_id AS id FROM upload_batches
    WHERE dataset_id IS NULL OR dataset_id NOT IN (SELECT dataset_id FROM datasets WHERE dataset_id IS NOT NULL)
    UNION ALL
    SELECT 'orphan', 'batch_columns', column_id FROM batch_columns
    WHERE batch_id NOT IN (SELECT batch_id FROM upload_batches WHERE batch_id IS NOT NULL)
    UNION ALL
    SELECT 'orphan', 'column_mappings', mapping_id FROM column_mappings
    WHERE batch_id NOT IN (SELECT batch_id FROM upload_batches WHERE batch_id IS NOT NULL)
    UNION ALL
    SELECT 'orphan', 'upload_rows', row_id FROM upload_rows
    WHERE batch_id NOT IN (SELECT batch_id FROM upload_batches WHERE batch_id IS NOT NULL)
    UNION ALL
    SELECT 'orphan', 'datasets', dataset_id FROM datasets
    WHERE owner_id IS NOT NULL AND owner_id NOT IN (SELECT user_id FROM accounts WHERE user_id IS NOT NULL)
    UNION ALL
    SELECT DISTINCT 'duplicate_column', 'batch_columns', batch_id FROM batch_columns
    GROUP BY batch_id, source_name HAVING count(*) > 1
    UNION ALL
    SELECT DISTINCT 'duplicate_mapping', 'column_mappings', batch_id FROM (
        SELECT batch_id FROM column_mappings GROUP BY batch_id, source_column HAVING count(*) > 1
        UNION ALL
        SELECT batch_id FROM column_mappings GROUP BY batch_id, system_field HAVING count(*) > 1
    )
    UNION ALL
    SELECT 'mapping_without_column', 'column_mappings', m.mapping_id FROM column_mappings m
    WHERE NOT EXISTS (SELECT 1 FROM batch_columns c WHERE c.batch_id = m.batch_id AND c.source_name = m.source_column)
    UNION ALL
    SELECT 'bad_status', 'upload_batches', batch_id FROM upload_batches
    WHERE status IS NULL OR status NOT IN ('Pending', 'Mapped', 'Processing', 'Succeeded', 'Failed')
)
