-- Per batch, its profiled columns with the mapped field code as text, sorted.
SELECT c.batch_id,
    list_sort(list(struct_pack(source_name := c.source_name, data_type := c.data_type,
                               is_nullable := false, system_field := CAST(m.system_field AS VARCHAR)))) AS columns
FROM batch_columns c
LEFT JOIN column_mappings m ON m.batch_id = c.batch_id AND m.source_column = c.source_name
GROUP BY c.batch_id
