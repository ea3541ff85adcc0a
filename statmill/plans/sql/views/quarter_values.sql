-- One finite value per series and calendar quarter; `tick` counts quarters.
SELECT series_id,
       try_cast(year AS INTEGER) AS year,
       try_cast(period[3] AS INTEGER) AS quarter,
       try_cast(year AS INTEGER) * 4 + try_cast(period[3] AS INTEGER) - 1 AS tick,
       max(value) AS value
FROM archive_rows
WHERE series_id IS NOT NULL AND regexp_full_match(year, '[0-9]{4}')
  AND period IN ('Q01', 'Q02', 'Q03', 'Q04') AND isfinite(value)
GROUP BY ALL
