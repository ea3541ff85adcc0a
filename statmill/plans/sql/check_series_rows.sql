WITH flaws AS (
    SELECT trim(source_file, ' ') AS source_file,
           coalesce(trim(series_id, ' '), '') = '' AS no_series,
           NOT regexp_full_match(coalesce(year, ''), ' *[0-9]{4} *') AS bad_year,
           NOT regexp_full_match(coalesce(period, ''), ' *Q0[1-5] *') AS bad_period,
           coalesce(trim(value, ' '), '') = '' AS no_value,
           try_cast(trim(value, ' ') AS DOUBLE) IS NULL AS no_number
    FROM series_rows
)
SELECT source_file, count(*) AS n_rows,
       count(*) FILTER (no_series) AS n_no_series,
       count(*) FILTER (bad_year) AS n_bad_year,
       count(*) FILTER (bad_period) AS n_bad_period,
       count(*) FILTER (no_value) AS n_no_value,
       count(*) FILTER (no_number AND NOT no_value) AS n_unreadable,
       count(*) FILTER (NOT (no_series OR bad_year OR bad_period OR no_number)) AS n_clean
FROM flaws
GROUP BY source_file
