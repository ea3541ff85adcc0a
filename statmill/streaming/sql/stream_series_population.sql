SELECT revision_id, series_id, released_rows.year, period, value, population
FROM released_rows JOIN home_records ON released_rows.year = CAST(home_records.year AS VARCHAR)
WHERE period = 'Q01'
