SELECT dir_url,
       CASE WHEN count(page_id) = 0 THEN 'no_index'
            WHEN NOT coalesce(min(status) < 400, false) THEN 'failed'
            WHEN dir_url NOT IN (SELECT dir_url FROM listed_files) THEN 'empty'
            ELSE 'ready' END AS state,
       count(*) FILTER (action IN ('kept', 'added', 'failed')) AS n_source,
       count(landed.content) AS n_landed,
       count(*) FILTER (action IN ('added', 'failed')) AS n_new,
       count(*) FILTER (action = 'deleted') AS n_stale,
       CAST(coalesce(sum(octet_length(landed.content)) FILTER (action = 'deleted'), 0) AS BIGINT)
           AS stale_bytes
FROM synced_files
LEFT JOIN landed_files AS landed USING (dir_url, name)
FULL JOIN newest_pages USING (dir_url)
GROUP BY dir_url
