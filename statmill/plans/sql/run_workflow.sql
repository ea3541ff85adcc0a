SELECT series_id, year, round(sum(value), 6) AS total_value
FROM data_lines
WHERE origin = 'synced' AND ends_with(name, '.data.0.Current')
GROUP BY series_id, year
QUALIFY row_number() OVER (
    PARTITION BY series_id ORDER BY total_value DESC NULLS LAST, year NULLS LAST) = 1
