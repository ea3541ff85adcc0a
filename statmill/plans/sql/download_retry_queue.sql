WITH attempts AS (
    SELECT url, fetched_at, response_id, status,
           coalesce(status < 400 AND content IS NOT NULL, false) AS ok
    FROM file_responses
), marked AS (
    SELECT *, bool_or(ok) OVER (
        PARTITION BY url ORDER BY fetched_at DESC, response_id DESC) AS is_mended
    FROM attempts
)
SELECT url, count(*) FILTER (NOT is_mended) AS n_failures,
       min(fetched_at) FILTER (NOT is_mended) AS failing_since,
       last(status ORDER BY fetched_at, response_id) AS last_status,
       max(fetched_at) FILTER (ok) AS last_success_at
FROM marked
GROUP BY url
HAVING n_failures > 0
