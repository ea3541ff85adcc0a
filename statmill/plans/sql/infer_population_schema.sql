WITH fields AS (
    SELECT url, record, unnest(json_keys(record)) AS field_name
    FROM call_records SEMI JOIN kept_calls USING (response_id)
    WHERE json_type(record) = 'OBJECT'
), typed AS (
    SELECT url, field_name, nullif(json_type(record, '/' || field_name), 'NULL') AS kind FROM fields
)
SELECT url, field_name,
       CASE WHEN bool_and(kind IN ('BIGINT', 'UBIGINT')) THEN 'bigint'
            WHEN bool_and(kind IN ('BIGINT', 'UBIGINT', 'DOUBLE')) THEN 'double'
            WHEN bool_and(kind = 'BOOLEAN') THEN 'boolean'
            ELSE 'string' END AS field_type,
       count(*) AS n_present, count(*) - count(kind) AS n_null
FROM typed
GROUP BY url, field_name
