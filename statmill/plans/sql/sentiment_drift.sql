WITH texts AS (
    SELECT CAST(date_trunc('month', received_at) AS DATE) AS month, coalesce(z, 0) AS z,
           len(tokens) AS n_tokens, coalesce(n_known, 0) AS n_known
    FROM input_texts
    LEFT JOIN (
        SELECT * FROM input_sums
        WHERE model_name = 'main.nlp.sentiment_analysis_model' AND version = '1'
    ) USING (request_id, position)
    WHERE text IS NOT NULL
), bins AS (
    SELECT month, least(greatest(floor(z), -5), 4) AS bin,
           count(*) / sum(count(*)) OVER (PARTITION BY month) AS share
    FROM texts
    GROUP BY month, bin
), overlap AS (
    -- Two histograms are as far apart as the part that they do not have in common.
    SELECT bins.month, sum(least(bins.share, earliest.share)) AS common
    FROM bins JOIN bins AS earliest USING (bin)
    WHERE earliest.month = (SELECT min(month) FROM texts)
    GROUP BY bins.month
)
SELECT month, count(*) AS n_texts, count(*) FILTER (z >= 0) / count(*) AS positive_share,
       1 - sum(n_known) / nullif(sum(n_tokens), 0) AS unknown_share,
       1 - coalesce(max(common), 0) AS drift
FROM texts LEFT JOIN overlap USING (month)
GROUP BY month
