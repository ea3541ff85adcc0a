SELECT dir_url || name AS url, row_no, response_id, series_id, year, period, value
FROM data_lines
WHERE origin = 'downloaded'
