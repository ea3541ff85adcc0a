-- Every element of every request's inputs, with its tokens.
SELECT *, regexp_extract_all(lower(text), '\p{L}+') AS tokens
FROM (
    SELECT * EXCLUDE (inputs), unnest(inputs) AS text,
           CAST(unnest(range(len(inputs))) AS INTEGER) AS position
    FROM routed_requests
)
