-- The file names on every page that was fetched without an error.
SELECT page_id, url AS dir_url, fetched_at,
       split_part(split_part(href, '/', -1), '?', 1) AS name,
       count(*) AS n_links
FROM page_links JOIN index_pages USING (page_id)
WHERE status < 400 AND contains(split_part(split_part(href, '/', -1), '?', 1), '.')
GROUP BY ALL
