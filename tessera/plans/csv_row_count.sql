SELECT file_id, greatest(len(lines) - 1, 0)::BIGINT AS rows FROM file_lines
