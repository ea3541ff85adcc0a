SELECT series_id, year, period, count(*) AS n_rows, count(DISTINCT source_file) AS n_files,
       count(DISTINCT value) AS n_values, min(value) AS min_value, max(value) AS max_value
FROM archive_rows
WHERE series_id IS NOT NULL AND year IS NOT NULL AND period IS NOT NULL
GROUP BY series_id, year, period
HAVING count(*) > 1
