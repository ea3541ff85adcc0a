SELECT series_id, year, total_value,
       CAST(row_number() OVER (
           PARTITION BY series_id ORDER BY total_value DESC NULLS LAST, year NULLS LAST
       ) AS INTEGER) AS year_rank
FROM year_sums
