SELECT 'directory' AS kind, dir_url AS url,
       dir_url IN (SELECT dir_url FROM listed_files) AS succeeded,
       count(*) FILTER (action = 'added') AS n_added,
       count(*) FILTER (action = 'deleted') AS n_deleted,
       count(content) AS n_stored
FROM newest_pages FULL JOIN synced_files USING (dir_url)
GROUP BY dir_url
UNION ALL
SELECT 'api', url, last(document IS NOT NULL ORDER BY fetched_at, response_id), NULL, NULL,
       least(count(document), 1)
FROM judged_calls
GROUP BY url
