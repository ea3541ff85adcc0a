-- The time-series files of three origins: landed, in the synced mirror, and newest downloaded.
WITH files AS (
    SELECT 'landed' AS origin, dir_url, name, NULL AS response_id, content FROM landed_files
    UNION ALL
    SELECT 'synced', dir_url, name, NULL, content FROM synced_files WHERE content IS NOT NULL
    UNION ALL
    SELECT 'downloaded', regexp_extract(url, '(?s)^.*/'), split_part(url, '/', -1),
           response_id, content
    FROM file_responses
    WHERE status < 400 AND content IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, response_id DESC) = 1
), split AS (
    SELECT * EXCLUDE (content),
           list_filter(regexp_split_to_array(decode(content, 'replace'), '[\r\n]'),
                       lambda line: NOT regexp_full_match(line, '[\s\v\x85\p{Z}]*')) AS lines
    FROM files
    WHERE contains(name, '.data.')
)
SELECT * EXCLUDE (lines),
       string_split(lines[1], chr(9)) AS raw_header,
       list_transform(string_split(lines[1], chr(9)), lambda cell: trim(cell, ' ')) AS header,
       lines[2:] AS lines
FROM split
