SELECT url, year, population, response_id
FROM call_records
WHERE year IS NOT NULL AND population IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY url, year ORDER BY fetched_at DESC, response_id DESC, population DESC) = 1
