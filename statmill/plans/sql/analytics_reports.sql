WITH loaded AS (
    SELECT * FROM data_lines WHERE origin = 'landed' AND ends_with(name, '.data.0.Current')
), best AS (
    SELECT series_id, year, round(sum(value), 6) AS total
    FROM loaded
    GROUP BY series_id, year
    QUALIFY row_number() OVER (
        PARTITION BY series_id ORDER BY total DESC NULLS LAST, year NULLS LAST) = 1
)
SELECT 'joined' AS report, series_id, loaded.year, period, value, population
FROM loaded JOIN home_records ON loaded.year = CAST(home_records.year AS VARCHAR)
WHERE series_id = 'PRS30006032' AND period = 'Q01'
UNION ALL BY NAME
SELECT 'best_year' AS report, series_id, year, total AS value FROM best
UNION ALL BY NAME
SELECT 'stats' AS report, avg(population) AS mean_population,
       stddev_samp(population) AS stddev_population
FROM home_records
WHERE year BETWEEN 2013 AND 2018
