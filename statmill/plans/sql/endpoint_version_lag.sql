WITH pins AS (
    SELECT *, CASE WHEN regexp_full_match(version, '[0-9]+') THEN try_cast(version AS HUGEINT) END
                  AS number
    FROM serving_endpoints
), standing AS (
    SELECT endpoint, pins.model_name, pins.version,
           coalesce(bool_or(known.version = pins.version), false) AS is_registered,
           count(*) FILTER (known.number > pins.number) AS n_newer,
           min(registered_at) FILTER (known.number > pins.number) AS outdated_since
    FROM pins LEFT JOIN numbered_versions AS known USING (model_name)
    GROUP BY ALL
)
SELECT standing.*, count(DISTINCT request_id) AS n_requests,
       count(DISTINCT request_id) FILTER (received_at >= outdated_since) AS n_outdated
FROM standing LEFT JOIN score_requests USING (endpoint)
GROUP BY ALL
