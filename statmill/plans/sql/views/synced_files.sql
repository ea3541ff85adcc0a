-- Every listed or landed file with what a sync does to it and its content afterwards.
WITH compared AS (
    SELECT dir_url, name, landed.content,
           CASE WHEN dir_url NOT IN (SELECT dir_url FROM listed_files) THEN 'skipped'
                WHEN listed.n_links IS NULL THEN 'deleted'
                WHEN landed.content IS NOT NULL THEN 'kept' END AS action
    FROM listed_files AS listed FULL JOIN landed_files AS landed USING (dir_url, name)
)
SELECT dir_url, name,
       coalesce(action, CASE WHEN answer.ok THEN 'added' ELSE 'failed' END) AS action,
       CASE WHEN action IN ('kept', 'skipped') THEN compared.content
            WHEN action IS NULL AND answer.ok THEN answer.content END AS content
FROM compared LEFT JOIN newest_answers AS answer ON answer.url = dir_url || name
