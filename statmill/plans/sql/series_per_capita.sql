SELECT series_id, archive_rows.year, period, value, population,
       value * 1000000 / nullif(population, 0) AS per_million
FROM archive_rows JOIN home_records ON archive_rows.year = CAST(home_records.year AS VARCHAR)
