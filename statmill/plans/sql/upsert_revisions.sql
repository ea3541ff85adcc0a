WITH base AS (
    SELECT series_id, year, period, max(value) AS value, true AS in_archive
    FROM archive_rows
    WHERE series_id IS NOT NULL AND year IS NOT NULL AND period IS NOT NULL
    GROUP BY series_id, year, period
)
SELECT series_id, year, period,
       CASE WHEN revision_id IS NULL THEN base.value ELSE revised.value END AS value,
       revision_id,
       CASE WHEN in_archive IS NULL THEN 'inserted'
            WHEN revision_id IS NOT NULL AND revised.value IS DISTINCT FROM base.value
                THEN 'updated'
            ELSE 'unchanged' END AS action
FROM base FULL JOIN last_revisions AS revised USING (series_id, year, period)
