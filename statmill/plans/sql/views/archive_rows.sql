-- The archive with its cells trimmed and its values read as numbers.
SELECT trim(series_id, ' ') AS series_id,
       trim(year, ' ') AS year,
       trim(period, ' ') AS period,
       try_cast(trim(value, ' ') AS DOUBLE) AS value,
       trim(footnote_codes, ' ') AS footnote_codes,
       trim(source_file, ' ') AS source_file
FROM series_rows
