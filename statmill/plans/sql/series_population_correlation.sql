WITH yearly AS (
    SELECT series_id, year, max(value) AS value
    FROM archive_rows
    WHERE series_id IS NOT NULL AND period = 'Q01' AND isfinite(value)
    GROUP BY ALL
), people AS (
    SELECT CAST(year AS VARCHAR) AS year, max(population) AS population
    FROM home_records
    WHERE population IS NOT NULL
    GROUP BY ALL
)
SELECT series_id, count(*) AS n_years,
       CASE WHEN count(*) >= 3 AND count(DISTINCT value) > 1 AND count(DISTINCT population) > 1
            THEN round(corr(value, population), 9) END AS correlation
FROM yearly JOIN people USING (year)
GROUP BY series_id
