WITH base AS (
    SELECT series_id, year, period, max(value) FILTER (isfinite(value)) AS value
    FROM archive_rows
    WHERE series_id IS NOT NULL AND year IS NOT NULL AND period IS NOT NULL
    GROUP BY series_id, year, period
), states AS (
    SELECT 'old' AS state, * FROM base
    UNION ALL
    SELECT 'new', * FROM base ANTI JOIN last_revisions USING (series_id, year, period)
    UNION ALL
    SELECT 'new', series_id, year, period, value FROM last_revisions WHERE isfinite(value)
), best AS (
    SELECT state, series_id, year, round(sum(value), 6) AS total
    FROM states
    WHERE value IS NOT NULL
    GROUP BY state, series_id, year
    QUALIFY row_number() OVER (PARTITION BY state, series_id ORDER BY total DESC, year) = 1
)
SELECT series_id,
       max(year) FILTER (state = 'old') AS old_year, max(total) FILTER (state = 'old') AS old_total,
       max(year) FILTER (state = 'new') AS new_year, max(total) FILTER (state = 'new') AS new_total
FROM best
GROUP BY series_id
HAVING old_year IS DISTINCT FROM new_year
