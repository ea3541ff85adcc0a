SELECT endpoint, date_trunc('hour', received_at) AS hour_start,
       count(DISTINCT request_id) AS n_requests, count(label) AS n_texts,
       count(*) FILTER (label = 'POSITIVE') AS n_positive, avg(score) AS mean_score
FROM routed_requests LEFT JOIN served_inputs USING (request_id)
WHERE status IN ('ok', 'bad_request')
GROUP BY ALL
