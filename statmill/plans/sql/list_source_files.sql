SELECT dir_url, name, dir_url || name AS file_url, n_links FROM listed_files
