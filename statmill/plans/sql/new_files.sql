SELECT dir_url, name, dir_url || name AS url
FROM listed_files ANTI JOIN landed_files USING (dir_url, name)
