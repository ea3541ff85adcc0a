-- The archive summed by series and year.
SELECT series_id, year, round(sum(value), 6) AS total_value,
       count(*) AS n_rows, count(value) AS n_values
FROM archive_rows
GROUP BY series_id, year
