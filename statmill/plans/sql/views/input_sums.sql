-- Each input's known tokens and their sum of weights, under every version that knows any of them.
SELECT request_id, position, model_name, version, count(*) AS n_known, sum(weight) AS z
FROM (SELECT request_id, position, unnest(tokens) AS token FROM input_texts)
JOIN model_weights USING (token)
GROUP BY ALL
