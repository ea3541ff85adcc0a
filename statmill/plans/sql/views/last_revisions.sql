-- Each observation's last revision, and how many it has had.
SELECT series_id, year, period, value, revision_id, released_at,
       count(*) OVER (PARTITION BY series_id, year, period) AS n_revisions
FROM released_rows
WHERE series_id IS NOT NULL AND year IS NOT NULL AND period IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY series_id, year, period ORDER BY released_at DESC, revision_id DESC) = 1
