SELECT url, response_id, trim(regexp_replace(document, '[\r\n]\s*', ' ', 'g'), ' ') AS json_line,
       CASE WHEN json_type(document, '$.data') = 'ARRAY'
            THEN CAST(json_array_length(document, '$.data') AS INTEGER) END AS n_records
FROM kept_calls
