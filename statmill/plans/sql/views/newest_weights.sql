-- The greatest version of the default model that has weights.
SELECT model_name, arg_max(version, try_cast(version AS HUGEINT)) AS version
FROM model_weights
WHERE model_name = 'main.nlp.sentiment_analysis_model' AND regexp_full_match(version, '[0-9]+')
GROUP BY model_name
