SELECT series_id, count(*) AS n_values, round(avg(value), 9) AS mean_value,
       round(stddev_samp(value), 9) AS stddev_value
FROM archive_rows
WHERE series_id IS NOT NULL AND regexp_full_match(year, '201[3-8]') AND isfinite(value)
GROUP BY series_id
