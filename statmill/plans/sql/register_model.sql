WITH added AS (
    SELECT model_name, count(*) AS n_tokens,
           coalesce((SELECT max(number) FROM numbered_versions AS old
                     WHERE old.model_name = pretrained.model_name), 0) + 1 AS number
    FROM model_weights AS pretrained
    WHERE version = '1'
    GROUP BY model_name
), registry AS (
    SELECT model_name, version, number, NULL AS n_tokens FROM numbered_versions
    UNION ALL
    SELECT model_name, CAST(number AS VARCHAR), number, n_tokens FROM added
)
SELECT model_name, version, n_tokens IS NOT NULL AS is_new,
       coalesce(number = max(number) OVER (PARTITION BY model_name), false) AS is_latest, n_tokens
FROM registry
