SELECT series_id, try_cast(year AS INTEGER) AS year,
       max(value) FILTER (period = 'Q01') AS q01,
       max(value) FILTER (period = 'Q02') AS q02,
       max(value) FILTER (period = 'Q03') AS q03,
       max(value) FILTER (period = 'Q04') AS q04,
       max(value) FILTER (period = 'Q05') AS q05,
       round(q05 - (q01 + q02 + q03 + q04) / 4, 6) AS annual_gap
FROM archive_rows
WHERE series_id IS NOT NULL AND regexp_full_match(year, '[0-9]{4}')
  AND regexp_full_match(period, 'Q0[1-5]') AND isfinite(value)
GROUP BY series_id, year
