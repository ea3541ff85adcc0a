SELECT page_id, position, href FROM page_links
