SELECT series_id, first(year ORDER BY total_value DESC NULLS LAST, year NULLS LAST) AS year,
       max(total_value) AS total_value
FROM year_sums
GROUP BY series_id
