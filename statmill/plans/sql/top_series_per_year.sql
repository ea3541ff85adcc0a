SELECT year,
       CAST(row_number() OVER (PARTITION BY year ORDER BY total_value DESC, series_id) AS INTEGER)
           AS place,
       series_id, total_value
FROM year_sums
WHERE series_id IS NOT NULL AND year IS NOT NULL AND total_value IS NOT NULL
QUALIFY place <= 10
