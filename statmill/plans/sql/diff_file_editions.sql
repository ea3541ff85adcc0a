WITH newer AS (
    SELECT dir_url, name
    FROM landed_files JOIN newest_answers AS answer ON answer.url = dir_url || name
    WHERE answer.ok AND answer.fetched_at > landed_at
)
SELECT dir_url, name, series_id, year, period,
       CASE WHEN bool_and(origin = 'downloaded') THEN 'added'
            WHEN bool_and(origin = 'landed') THEN 'removed' ELSE 'changed' END AS change,
       max(value) FILTER (origin = 'landed') AS old_value,
       max(value) FILTER (origin = 'downloaded') AS new_value
FROM data_lines SEMI JOIN newer USING (dir_url, name)
WHERE origin <> 'synced' AND series_id IS NOT NULL AND period IS NOT NULL
  AND regexp_full_match(year, '[0-9]{4}')
GROUP BY dir_url, name, series_id, year, period
HAVING change <> 'changed' OR old_value IS DISTINCT FROM new_value
