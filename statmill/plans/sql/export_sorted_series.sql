SELECT row_number() OVER (
           ORDER BY series_id NULLS FIRST, year DESC NULLS LAST,
                    period NULLS FIRST, value NULLS FIRST
       ) AS position,
       series_id, year, period, value
FROM archive_rows
