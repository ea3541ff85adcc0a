WITH headers AS (
    SELECT raw_header,
           list_transform(raw_header, lambda cell: regexp_replace(
               cell, '^[\s\v\x85\p{Z}]+|[\s\v\x85\p{Z}]+$', '', 'g')) AS names
    FROM data_files
    WHERE origin = 'landed'
)
SELECT array_to_string(names, '|') AS layout, count(*) AS n_files,
       count(*) FILTER (names <> raw_header) AS n_renamed,
       coalesce(len(list_distinct(names)) < len(names), false) AS has_collision,
       coalesce(array_to_string(list_filter(
           ['series_id', 'year', 'period', 'value'],
           lambda required: NOT coalesce(list_contains(names, required), false)), ','), '')
           AS missing_columns
FROM headers
GROUP BY names
