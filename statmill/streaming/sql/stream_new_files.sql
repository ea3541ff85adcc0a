SELECT dir_url, name, dir_url || name AS file_url, min(fetched_at) AS first_seen,
       max(fetched_at) AS last_seen, count(*) AS n_pages
FROM page_files
GROUP BY dir_url, name
