-- Each url's snapshot: its newest good response.
SELECT *
FROM judged_calls
WHERE document IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, response_id DESC) = 1
