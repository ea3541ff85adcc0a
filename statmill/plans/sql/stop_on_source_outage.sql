WITH calls AS (
    SELECT 'directory' AS kind, url, fetched_at, page_id AS id, status,
           CASE WHEN page_id NOT IN (SELECT page_id FROM page_files) THEN 'no_files' END AS flaw
    FROM index_pages
    UNION ALL
    SELECT 'api', url, fetched_at, response_id, status,
           CASE WHEN document IS NULL THEN 'invalid_json' END
    FROM judged_calls
), judged AS (
    SELECT *, CASE WHEN status IS NULL THEN 'no_answer'
                   WHEN status >= 400 THEN 'http_error' ELSE flaw END AS reason,
           count(*) FILTER (status < 400 AND flaw IS NULL) OVER newest_first = 0 AS is_ongoing,
           row_number() OVER newest_first AS age
    FROM calls
    WINDOW newest_first AS (PARTITION BY kind, url ORDER BY fetched_at DESC, id DESC)
)
SELECT kind, url, max(reason) FILTER (age = 1) AS reason,
       count(*) FILTER (is_ongoing) AS n_failures,
       min(fetched_at) FILTER (is_ongoing) AS down_since,
       max(fetched_at) FILTER (NOT is_ongoing) AS last_good_at
FROM judged
GROUP BY kind, url
HAVING bool_or(is_ongoing)
UNION ALL
SELECT DISTINCT 'directory', dir_url, 'no_index', 0, NULL, NULL
FROM landed_files
WHERE dir_url NOT IN (SELECT url FROM index_pages)
