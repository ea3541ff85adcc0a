SELECT dir_url, name, row_no, n_fields, n_expected, raw_line
FROM data_lines
WHERE origin = 'landed' AND n_fields <> n_expected
