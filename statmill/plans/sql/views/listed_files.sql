-- The files that each directory lists now.
SELECT dir_url, name, n_links
FROM page_files
WHERE page_id IN (SELECT page_id FROM newest_pages)
