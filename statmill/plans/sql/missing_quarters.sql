SELECT series_id, opening // 4 AS from_year, opening % 4 + 1 AS from_quarter,
       closing // 4 AS to_year, closing % 4 + 1 AS to_quarter, closing - opening + 1 AS n_missing
FROM (
    SELECT series_id, tick + 1 AS opening,
           lead(tick) OVER (PARTITION BY series_id ORDER BY tick) - 1 AS closing
    FROM quarter_values
)
WHERE opening <= closing
