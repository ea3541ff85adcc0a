SELECT dir_url, name,
       CASE WHEN answer.url IS NULL THEN 'unverified'
            WHEN answer.content = landed.content THEN 'unchanged'
            ELSE 'updated' END AS action,
       CASE WHEN answer.content <> landed.content THEN fetched_at ELSE landed_at END AS landed_at,
       sha256(coalesce(answer.content, landed.content)) AS sha256
FROM landed_files AS landed
LEFT JOIN newest_answers AS answer
    ON answer.url = dir_url || name AND answer.ok AND answer.fetched_at > landed.landed_at
