WITH calls AS (
    SELECT url, count(*) - count(document) AS n_rejected,
           last(document IS NULL ORDER BY fetched_at, response_id) AS last_failed
    FROM judged_calls
    GROUP BY url
)
SELECT url, response_id, fetched_at,
       CASE WHEN json_type(document, '$.data') = 'ARRAY'
            THEN CAST(json_array_length(document, '$.data') AS INTEGER) END AS n_records,
       n_rejected, last_failed
FROM calls LEFT JOIN kept_calls USING (url)
