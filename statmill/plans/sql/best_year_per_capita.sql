WITH totals AS (
    SELECT series_id, year, round(sum(value), 6) AS total_value
    FROM archive_rows
    WHERE series_id IS NOT NULL AND isfinite(value)
    GROUP BY ALL
), people AS (
    SELECT CAST(year AS VARCHAR) AS year, max(population) AS population
    FROM home_records
    WHERE population > 0
    GROUP BY ALL
)
SELECT series_id, year, total_value, population, total_value * 1000000 / population AS per_million
FROM totals JOIN people USING (year)
QUALIFY row_number() OVER (PARTITION BY series_id ORDER BY per_million DESC, year) = 1
