-- The 500 stored log entries that arrived last.
SELECT seq, payload FROM log_entries ORDER BY seq DESC LIMIT 500
