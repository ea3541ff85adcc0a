-- Every line below the header of a time-series file, with its cells looked up by name.
WITH numbered AS (
    SELECT origin, dir_url, name, response_id, header,
           unnest(lines) AS raw_line, unnest(range(1, len(lines) + 1)) AS row_no
    FROM data_files
), split AS (
    SELECT *, list_transform(string_split(raw_line, chr(9)),
                             lambda cell: nullif(trim(cell, ' '), '')) AS cells
    FROM numbered
)
SELECT origin, dir_url, name, response_id, row_no, raw_line,
       CAST(len(cells) AS INTEGER) AS n_fields,
       CAST(len(header) AS INTEGER) AS n_expected,
       cells[list_position(header, 'series_id')] AS series_id,
       cells[list_position(header, 'year')] AS year,
       cells[list_position(header, 'period')] AS period,
       cells[list_position(header, 'value')] AS value_text,
       try_cast(cells[list_position(header, 'value')] AS DOUBLE) AS value,
       cells[list_position(header, 'footnote_codes')] AS footnote_codes
FROM split
