WITH served AS (
    SELECT * FROM input_sums
    WHERE model_name = 'main.nlp.sentiment_analysis_model' AND version = '1'
), newest AS (
    SELECT * FROM input_sums SEMI JOIN newest_weights USING (model_name, version)
)
SELECT endpoint,
       CASE WHEN served.z < 0 THEN 'NEGATIVE' ELSE 'POSITIVE' END AS old_label,
       CASE WHEN newest.z < 0 THEN 'NEGATIVE' ELSE 'POSITIVE' END AS new_label,
       count(*) AS n_texts,
       avg(1 / (1 + exp(-abs(coalesce(served.z, 0))))) AS mean_old_score,
       avg(1 / (1 + exp(-abs(coalesce(newest.z, 0))))) AS mean_new_score
FROM input_texts
LEFT JOIN served USING (request_id, position)
LEFT JOIN newest USING (request_id, position)
WHERE text IS NOT NULL
GROUP BY ALL
