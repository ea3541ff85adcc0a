-- What the source answers now for each file url.
SELECT *, coalesce(status < 400 AND content IS NOT NULL, false) AS ok
FROM file_responses
QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, response_id DESC) = 1
