SELECT series_id, year, period, value, revision_id, released_at, n_revisions FROM last_revisions
