-- Each request once, with the model version behind its endpoint and whether it can be scored.
SELECT request.*, model_name, version,
       CASE WHEN model_name IS NULL THEN 'unknown_endpoint'
            WHEN NOT EXISTS (
                SELECT 1 FROM model_weights AS stored
                WHERE stored.model_name = pin.model_name AND stored.version = pin.version
            ) THEN 'no_model'
            WHEN coalesce(len(inputs), 0) = 0 THEN 'bad_request'
            ELSE 'ok' END AS status
FROM (SELECT DISTINCT * FROM score_requests) AS request
LEFT JOIN serving_endpoints AS pin USING (endpoint)
