SELECT series_id, year, total_value
FROM year_sums
QUALIFY row_number() OVER (
    PARTITION BY series_id ORDER BY total_value DESC NULLS LAST, year NULLS LAST) = 1
