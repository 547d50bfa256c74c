WITH c AS (
    SELECT file_id,
        list_filter(lines, lambda x: NOT regexp_full_match(x, '[\s\x{0B}\x{85}\p{Z}]*'))[1:10] AS checked
    FROM file_lines
), d AS (
    SELECT file_id, list_position(list_transform(checked, lambda x: contains(lower(x), 'drop table') OR contains(lower(x), 'delete from') OR contains(lower(x), 'insert into')
        OR contains(lower(x), 'update set') OR contains(lower(x), 'create table') OR contains(lower(x), 'exec ')
        OR contains(lower(x), 'execute ') OR contains(lower(x), 'xp_') OR contains(lower(x), 'sp_')
        OR contains(lower(x), 'union select') OR contains(lower(x), ''' or ') OR contains(lower(x), '" or ')
        OR contains(lower(x), '''; drop') OR contains(lower(x), '"; drop') OR contains(lower(x), '/*')
        OR contains(lower(x), '*/') OR contains(lower(x), '--') OR contains(lower(x), '@@')
        OR contains(lower(x), '<script') OR contains(lower(x), '</script>') OR contains(lower(x), 'javascript:')
        OR contains(lower(x), 'vbscript:') OR contains(lower(x), 'onload=') OR contains(lower(x), 'onerror=')
        OR contains(lower(x), 'onclick=') OR contains(lower(x), 'onmouseover=') OR contains(lower(x), 'onfocus=')
        OR contains(lower(x), 'onblur=') OR contains(lower(x), 'expression(') OR contains(lower(x), '<iframe')
        OR contains(lower(x), '<object') OR contains(lower(x), '<embed') OR contains(lower(x), '<link')
        OR contains(lower(x), '<meta')), true) AS line_no
    FROM c
)
SELECT file_id, line_no::INTEGER AS line_no FROM d WHERE line_no > 0
