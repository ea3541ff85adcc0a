WITH arrivals AS (
    SELECT *, received_at - lag(received_at) OVER (PARTITION BY endpoint ORDER BY received_at)
                  > INTERVAL 30 MINUTE AS woke_up
    FROM routed_requests
), numbered AS (
    SELECT *, count(*) FILTER (woke_up) OVER (PARTITION BY endpoint ORDER BY received_at) AS spell
    FROM arrivals
)
SELECT endpoint, min(received_at) AS started_at, max(received_at) AS ended_at,
       count(*) AS n_requests, CAST(coalesce(sum(len(inputs)), 0) AS BIGINT) AS n_inputs
FROM numbered
GROUP BY endpoint, spell
