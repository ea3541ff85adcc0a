SELECT dir_url, name, octet_length(content) AS n_bytes, sha256(content) AS sha256 FROM landed_files
