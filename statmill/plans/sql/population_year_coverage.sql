WITH sides AS (
    SELECT year, series_id, false AS is_record FROM archive_rows
    UNION ALL
    SELECT CAST(year AS VARCHAR), NULL, true FROM home_records
), counts AS (
    SELECT year, count(*) FILTER (NOT is_record) AS n_rows, count(DISTINCT series_id) AS n_series,
           count(*) FILTER (is_record) AS n_records
    FROM sides
    GROUP BY year
)
SELECT *, CASE WHEN year IS NULL THEN 0 ELSE n_rows * n_records END AS n_pairs,
       CASE WHEN year IS NULL THEN 'no_year'
            WHEN n_records = 0 THEN 'no_population'
            WHEN n_rows = 0 THEN 'no_series'
            WHEN n_records > 1 THEN 'multiplied'
            ELSE 'matched' END AS coverage
FROM counts
