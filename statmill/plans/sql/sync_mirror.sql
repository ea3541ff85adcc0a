SELECT dir_url, name, action, sha256(content) AS sha256 FROM synced_files
