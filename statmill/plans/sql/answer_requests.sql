SELECT request_id, status, labels, scores
FROM routed_requests
LEFT JOIN (
    SELECT request_id, list(label ORDER BY position) AS labels,
           list(round(score, 6) ORDER BY position) AS scores
    FROM served_inputs
    GROUP BY request_id
) USING (request_id)
