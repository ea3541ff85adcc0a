WITH ranked AS (
    SELECT model_name, version, z, label = 'POSITIVE' AS is_positive,
           rank() OVER (PARTITION BY model_name, version ORDER BY z)
               + (count(*) OVER (PARTITION BY model_name, version, z) - 1) / 2 AS mid_rank
    FROM review_sums
    WHERE z IS NOT NULL AND label IN ('POSITIVE', 'NEGATIVE')
)
SELECT model_name, version,
       count(*) FILTER (is_positive AND z >= 0) AS tp,
       count(*) FILTER (NOT is_positive AND z >= 0) AS fp,
       count(*) FILTER (NOT is_positive AND z < 0) AS tn,
       count(*) FILTER (is_positive AND z < 0) AS fn,
       (tp + tn) / nullif(count(z), 0) AS accuracy,
       (sum(mid_rank) FILTER (is_positive) - (tp + fn) * (tp + fn + 1) / 2)
           / nullif((tp + fn) * (fp + tn), 0) AS auc
FROM (SELECT DISTINCT model_name, version FROM model_weights)
LEFT JOIN ranked USING (model_name, version)
GROUP BY model_name, version
