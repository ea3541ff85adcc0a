WITH counts AS (
    SELECT response_id,
           CAST(count(*) AS INTEGER) AS n_records,
           CAST(count(*) FILTER (year IS NULL OR population IS NULL) AS INTEGER) AS n_unusable,
           CAST(count(year) - count(DISTINCT year) AS INTEGER) AS n_repeated
    FROM call_records
    GROUP BY response_id
)
SELECT response_id,
       CASE WHEN status IS NULL THEN 'no_answer'
            WHEN status >= 400 THEN 'http_error'
            WHEN document IS NULL THEN 'invalid_json'
            WHEN json_type(document, '$.data') IS DISTINCT FROM 'ARRAY' THEN 'no_data'
            WHEN n_records IS NULL THEN 'empty_data'
            ELSE 'ok' END AS verdict,
       n_records, n_unusable, n_repeated
FROM judged_calls LEFT JOIN counts USING (response_id)
