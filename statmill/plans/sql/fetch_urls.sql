SELECT url, coalesce(answer.ok, false) AS ok, status,
       CASE WHEN answer.ok THEN octet_length(content) END AS n_bytes,
       CASE WHEN answer.ok THEN sha256(content) END AS sha256,
       CASE WHEN answer.ok THEN NULL
            WHEN response_id IS NULL THEN 'no answer was recorded'
            WHEN status IS NULL THEN 'timed out'
            WHEN status < 400 THEN 'the answer has no body'
            ELSE 'HTTP status ' || status END AS error
FROM (SELECT DISTINCT dir_url || name AS url FROM landed_files)
LEFT JOIN newest_answers AS answer USING (url)
