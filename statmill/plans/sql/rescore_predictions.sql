WITH scored AS (
    SELECT text_id, created_at, model_name, version, 1 / (1 + exp(-abs(z))) AS score,
           CASE WHEN z >= 0 THEN 'POSITIVE' WHEN z < 0 THEN 'NEGATIVE' END AS label
    FROM review_sums
    WHERE model_name = 'main.nlp.sentiment_analysis_model'
)
SELECT fresh.text_id, fresh.label, fresh.score, fresh.version, stored.label AS old_label,
       CASE WHEN stored.text_id IS NULL THEN 'inserted'
            WHEN stored.label IS DISTINCT FROM fresh.label THEN 'relabelled'
            ELSE 'confirmed' END AS action
FROM scored AS fresh
SEMI JOIN newest_weights USING (model_name, version)
LEFT JOIN scored AS stored
    ON stored.text_id = fresh.text_id AND stored.version = '1'
   AND stored.created_at < TIMESTAMP '2024-07-01'
