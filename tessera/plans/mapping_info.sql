SELECT b.batch_id, f.system_field::INTEGER AS system_field, f.name AS field_name,
    coalesce((SELECT list_sort(list(m.source_column)) FROM column_mappings m
              WHERE m.batch_id = b.batch_id AND m.system_field = f.system_field), []) AS mapped_columns
FROM upload_batches b
JOIN system_fields f ON f.system_field <> -1
