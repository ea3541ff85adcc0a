WITH releases AS (
    SELECT series_id, year, period, released_at, last(value ORDER BY revision_id) AS value
    FROM released_rows
    WHERE series_id IS NOT NULL AND year IS NOT NULL AND period IS NOT NULL
    GROUP BY series_id, year, period, released_at
), changes AS (
    SELECT *
    FROM releases
    WINDOW in_time AS (PARTITION BY series_id, year, period ORDER BY released_at)
    QUALIFY row_number() OVER in_time = 1 OR value IS DISTINCT FROM lag(value) OVER in_time
)
SELECT series_id, year, period, released_at AS valid_from,
       lead(released_at) OVER (PARTITION BY series_id, year, period ORDER BY released_at)
           AS valid_to,
       value
FROM changes
