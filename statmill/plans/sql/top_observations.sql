SELECT CAST(row_number() OVER (
           ORDER BY value DESC, series_id NULLS FIRST, year NULLS FIRST, period NULLS FIRST
       ) AS INTEGER) AS place,
       series_id, year, period, value
FROM archive_rows
WHERE isfinite(value)
QUALIFY place <= 20
