SELECT c.column_id, c.batch_id, c.source_name, c.data_type, m.system_field, f.name AS system_field_name
FROM batch_columns c
LEFT JOIN column_mappings m ON m.batch_id = c.batch_id AND m.source_column = c.source_name
LEFT JOIN system_fields f ON f.system_field = m.system_field
