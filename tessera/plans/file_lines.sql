-- Lines of each uploaded file: BOM dropped, split on LF with a CR before it removed,
-- a final newline adds no line, the empty file has none.
SELECT file_id, file_name, content,
    CASE
        WHEN body = '' THEN []::VARCHAR[]
        WHEN regexp_replace(body, '\r?\n\z', '') = '' THEN ['']
        ELSE string_split_regex(regexp_replace(body, '\r?\n\z', ''), '\r?\n')
    END AS lines
FROM (SELECT file_id, file_name, content, regexp_replace(content, '^\x{FEFF}', '') AS body FROM upload_files)
