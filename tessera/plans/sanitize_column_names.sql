WITH cells AS (
    SELECT file_id,
        list_transform(regexp_extract_all(',' || lines[1], ',((?:[^",]|"(?:[^"]|"")*(?:"|\z))*)', 1),
            lambda c: replace(regexp_replace(c, '"((?:[^"]|"")*)(?:"|\z)', '\1', 'g'), '""', '"')) AS header
    FROM file_lines WHERE len(lines) > 0
), names AS (
    SELECT file_id, generate_subscripts(header, 1) AS position, unnest(header) AS raw_name FROM cells
), cleaned AS (
    SELECT file_id, position, raw_name,
        regexp_replace(
            regexp_replace(raw_name, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+\z', '', 'g'),
            '[^a-zA-Z0-9_\x{4E00}-\x{9FFF}\s\x{0B}\x{85}\p{Z}\-\.]', '', 'g') AS kept
    FROM names
), prefixed AS (
    SELECT *, substring(CASE WHEN upper(kept) IN (
            'SELECT', 'INSERT', 'UPDATE', 'DELETE', 'DROP', 'CREATE', 'ALTER', 'EXEC', 'EXECUTE',
            'UNION', 'OR', 'AND', 'WHERE', 'FROM', 'INTO', 'SET', 'VALUES', 'TABLE', 'DATABASE',
            'TRUNCATE', 'GRANT', 'REVOKE', 'DECLARE', 'CAST', 'CONVERT', 'SUBSTRING', 'CHAR',
            'ASCII', 'WAITFOR', 'DELAY', 'XP_', 'SP_', 'OPENROWSET', 'OPENDATASOURCE')
        THEN 'Col_' || kept ELSE kept END, 1, 64) AS capped
    FROM cleaned
)
SELECT file_id, position::INTEGER AS position, raw_name,
    CASE WHEN regexp_full_match(raw_name, '[\s\x{0B}\x{85}\p{Z}]*') OR regexp_full_match(capped, '[\s\x{0B}\x{85}\p{Z}]*')
         THEN 'Column' ELSE capped END AS clean_name,
    (CASE WHEN regexp_full_match(raw_name, '[\s\x{0B}\x{85}\p{Z}]*') OR regexp_full_match(capped, '[\s\x{0B}\x{85}\p{Z}]*')
         THEN 'Column' ELSE capped END) <> raw_name AS changed
FROM prefixed
