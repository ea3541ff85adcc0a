WITH totals AS (
    SELECT series_id, year, round(sum(value), 6) AS total_value
    FROM quarter_values
    GROUP BY series_id, year
    HAVING count(*) = 4
)
SELECT series_id, year, total_value, count(*) OVER (PARTITION BY series_id) AS n_years,
       round(total_value - lead(total_value) OVER best_first, 6) AS margin
FROM totals
WINDOW best_first AS (PARTITION BY series_id ORDER BY total_value DESC, year)
QUALIFY row_number() OVER best_first = 1
