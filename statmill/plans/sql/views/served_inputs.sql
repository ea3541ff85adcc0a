-- The inputs of the valid requests, scored by the version that their endpoint pins.
SELECT request_id, position, version,
       CASE WHEN text IS NULL THEN NULL WHEN z < 0 THEN 'NEGATIVE' ELSE 'POSITIVE' END AS label,
       CASE WHEN text IS NOT NULL THEN 1 / (1 + exp(-abs(coalesce(z, 0)))) END AS score
FROM input_texts LEFT JOIN input_sums USING (request_id, position, model_name, version)
WHERE status = 'ok'
