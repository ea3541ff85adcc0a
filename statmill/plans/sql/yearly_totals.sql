SELECT series_id, year, total_value, n_rows, n_values FROM year_sums
