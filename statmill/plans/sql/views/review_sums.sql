-- Every review text's sum of weights under every stored model version; null for a null text.
WITH tokens AS (
    SELECT text_id, unnest(regexp_extract_all(lower(text), '\p{L}+')) AS token FROM review_texts
), sums AS (
    SELECT text_id, model_name, version, sum(weight) AS z
    FROM tokens JOIN model_weights USING (token)
    GROUP BY ALL
), pairs AS (
    SELECT *, unnest((SELECT list(DISTINCT {model_name: model_name, version: version})
                      FROM model_weights), recursive := true)
    FROM review_texts
)
SELECT text_id, created_at, label, model_name, version,
       CASE WHEN text IS NOT NULL THEN coalesce(z, 0) END AS z
FROM pairs LEFT JOIN sums USING (text_id, model_name, version)
