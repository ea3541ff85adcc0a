WITH counts AS (
    SELECT dir_url, name,
           CAST(coalesce(len(header), 0) AS INTEGER) AS n_columns,
           coalesce(list_contains(header, 'value'), false) AS has_value,
           count(row_no) AS n_rows,
           count(*) FILTER (n_fields <> n_expected) AS n_corrupt,
           count(value_text) - count(value) AS n_unreadable
    FROM data_files LEFT JOIN data_lines USING (origin, dir_url, name)
    WHERE origin = 'landed'
    GROUP BY ALL
)
SELECT *, CASE WHEN n_rows = 0 THEN 'no_rows'
               WHEN NOT has_value THEN 'no_value_column'
               WHEN n_corrupt > 0 THEN 'corrupt_rows' END AS warning
FROM counts
