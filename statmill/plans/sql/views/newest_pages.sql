-- Each directory's newest index page.
SELECT page_id, url AS dir_url, status
FROM index_pages
QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, page_id DESC) = 1
