-- One record per data line; header keys merged ignoring case (first spelling, last cell).
WITH cells AS (
    SELECT file_id, lines,
        list_transform(regexp_extract_all(',' || lines[1], ',((?:[^",]|"(?:[^"]|"")*(?:"|\z))*)', 1),
            lambda c: replace(regexp_replace(c, '"((?:[^"]|"")*)(?:"|\z)', '\1', 'g'), '""', '"')) AS header
    FROM file_lines WHERE len(lines) > 1
), plan AS (
    SELECT file_id, lines, header,
        list_transform(
            list_filter(range(1, len(header) + 1), lambda p: list_position(list_transform(header, lambda h: lower(h)), lower(header[p])) = p),
            lambda p: {'k': header[p],
                  'pos': len(header) - list_position(list_reverse(list_transform(header, lambda h: lower(h))), lower(header[p])) + 1}
        ) AS plan
    FROM cells
), data AS (
    SELECT file_id, plan, i - 1 AS line_no,
        list_transform(regexp_extract_all(',' || lines[i], ',((?:[^",]|"(?:[^"]|"")*(?:"|\z))*)', 1),
            lambda c: replace(regexp_replace(c, '"((?:[^"]|"")*)(?:"|\z)', '\1', 'g'), '""', '"')) AS row_cells
    FROM (SELECT file_id, plan, lines, unnest(range(2, len(lines) + 1)) AS i FROM plan)
)
SELECT file_id, line_no::INTEGER AS line_no,
    map(list_transform(plan, lambda e: e.k), list_transform(plan, lambda e: nullif(row_cells[e.pos], ''))) AS "values"
FROM data
