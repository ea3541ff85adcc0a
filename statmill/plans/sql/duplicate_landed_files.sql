SELECT sha256(content) AS sha256, count(*) AS n_files, count(DISTINCT dir_url) AS n_dirs,
       octet_length(content) * (count(*) - 1) AS wasted_bytes,
       first(dir_url || name ORDER BY landed_at, dir_url || name) AS first_url
FROM landed_files
WHERE octet_length(content) > 0
GROUP BY content
HAVING count(*) > 1
