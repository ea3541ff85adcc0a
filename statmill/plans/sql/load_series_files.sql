SELECT dir_url, name, row_no, series_id, year, period, value, footnote_codes,
       n_fields <> n_expected AS is_corrupt
FROM data_lines
WHERE origin = 'landed'
