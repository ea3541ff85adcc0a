SELECT series_id, archive_rows.year, period, value, population
FROM archive_rows JOIN home_records ON archive_rows.year = CAST(home_records.year AS VARCHAR)
WHERE series_id = 'PRS30006032' AND period = 'Q01'
