SELECT response_id, year, url, fetched_at,
       lag(max(population)) OVER (PARTITION BY url, year ORDER BY fetched_at, response_id)
           AS old_population,
       max(population) AS new_population
FROM call_records
WHERE year IS NOT NULL AND population IS NOT NULL
GROUP BY response_id, year, url, fetched_at
QUALIFY old_population <> new_population
