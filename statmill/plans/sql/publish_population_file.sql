WITH newest AS (
    SELECT response_id, json_extract(body, '$.data[*]') AS records
    FROM (
        SELECT response_id, fetched_at, body FROM judged_calls
        WHERE document IS NOT NULL AND ends_with(url, 'nation=0')
        UNION ALL
        SELECT NULL, landed_at, body FROM population_file
    )
    ORDER BY fetched_at DESC, response_id DESC NULLS FIRST
    LIMIT 1
)
SELECT CAST(position AS INTEGER) AS position,
       try_cast(trunc(try_cast(record ->> 'Year' AS DOUBLE)) AS INTEGER) AS year,
       try_cast(trunc(try_cast(record ->> 'Population' AS DOUBLE)) AS BIGINT) AS population,
       response_id, 'population_data/population_data.json' AS path
FROM (
    SELECT response_id, unnest(records) AS record, unnest(range(len(records))) AS position
    FROM newest
)
