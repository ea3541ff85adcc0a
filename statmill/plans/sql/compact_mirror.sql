SELECT dir_url,
       count(synced.content) AS n_files,
       CAST(coalesce(sum(octet_length(synced.content)), 0) AS BIGINT) AS live_bytes,
       count(*) FILTER (action = 'deleted') AS n_purged,
       CAST(coalesce(sum(octet_length(landed.content)) FILTER (action = 'deleted'), 0) AS BIGINT)
           AS purged_bytes
FROM synced_files AS synced LEFT JOIN landed_files AS landed USING (dir_url, name)
WHERE action <> 'failed'
GROUP BY dir_url
