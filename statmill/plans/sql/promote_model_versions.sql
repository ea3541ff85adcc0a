WITH servable AS (
    SELECT model_name, version, number
    FROM numbered_versions SEMI JOIN model_weights USING (model_name, version)
    WHERE number IS NOT NULL
), measured AS (
    SELECT model_name, version, number,
           avg(CAST((z >= 0) = (label = 'POSITIVE') AS INTEGER))
               FILTER (label IN ('POSITIVE', 'NEGATIVE')) AS accuracy
    FROM servable LEFT JOIN review_sums USING (model_name, version)
    GROUP BY ALL
), candidates AS (
    SELECT * FROM measured
    QUALIFY row_number() OVER (PARTITION BY model_name ORDER BY number DESC, version) = 1
), decided AS (
    SELECT endpoint, pin.version AS old_version, candidate.version AS candidate_version,
           CASE WHEN candidate.version IS NULL THEN 'not_ready'
                WHEN candidate.version = pin.version THEN 'current'
                WHEN pinned.accuracy > candidate.accuracy THEN 'held'
                ELSE 'promoted' END AS action,
           pinned.accuracy AS old_accuracy, candidate.accuracy AS candidate_accuracy
    FROM serving_endpoints AS pin
    LEFT JOIN measured AS pinned USING (model_name, version)
    LEFT JOIN candidates AS candidate ON candidate.model_name = pin.model_name
)
SELECT endpoint, old_version, candidate_version,
       CASE WHEN action = 'promoted' THEN candidate_version ELSE old_version END AS new_version,
       action, old_accuracy, candidate_accuracy
FROM decided
