WITH pages AS (
    SELECT page_id, dir_url, fetched_at, list(name) AS names FROM page_files GROUP BY ALL
), compared AS (
    SELECT *, lag(names, 1, []) OVER (PARTITION BY dir_url ORDER BY fetched_at, page_id) AS earlier
    FROM pages
)
SELECT page_id, name, dir_url, fetched_at,
       CASE WHEN list_contains(names, name) THEN 'added' ELSE 'removed' END AS change
FROM (SELECT *, unnest(list_distinct(names || earlier)) AS name FROM compared)
WHERE list_contains(names, name) <> list_contains(earlier, name)
