SELECT text_id, CASE WHEN z >= 0 THEN 'POSITIVE' WHEN z < 0 THEN 'NEGATIVE' END AS label,
       1 / (1 + exp(-abs(z))) AS score, version
FROM review_sums
WHERE model_name = 'main.nlp.sentiment_analysis_model' AND version = '1'
