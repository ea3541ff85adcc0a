SELECT series_id, year, period, value, footnote_codes, source_file FROM archive_rows
