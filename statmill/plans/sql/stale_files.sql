SELECT dir_url, name, octet_length(content) AS n_bytes
FROM landed_files ANTI JOIN listed_files USING (dir_url, name)
WHERE dir_url IN (SELECT dir_url FROM listed_files)
