-- The later releases, cleaned like the archive, with each revision once.
SELECT DISTINCT revision_id,
       released_at,
       trim(series_id, ' ') AS series_id,
       trim(year, ' ') AS year,
       trim(period, ' ') AS period,
       try_cast(trim(value, ' ') AS DOUBLE) AS value
FROM series_revisions
