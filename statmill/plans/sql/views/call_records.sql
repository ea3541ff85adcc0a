-- The records of every good API response.
SELECT response_id, url, fetched_at, position, record,
       try_cast(trunc(try_cast(record ->> 'Year' AS DOUBLE)) AS INTEGER) AS year,
       try_cast(trunc(try_cast(record ->> 'Population' AS DOUBLE)) AS BIGINT) AS population
FROM (
    SELECT *, unnest(records) AS record, CAST(unnest(range(len(records))) AS INTEGER) AS position
    FROM (SELECT *, json_extract(document, '$.data[*]') AS records FROM judged_calls)
)
