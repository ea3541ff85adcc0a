-- The records of the home nation's landed snapshot.
SELECT try_cast(trunc(try_cast(record ->> 'Year' AS DOUBLE)) AS INTEGER) AS year,
       try_cast(trunc(try_cast(record ->> 'Population' AS DOUBLE)) AS BIGINT) AS population
FROM (SELECT unnest(json_extract(body, '$.data[*]')) AS record FROM population_file)
