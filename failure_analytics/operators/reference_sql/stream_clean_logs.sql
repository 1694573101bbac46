-- After the whole log has streamed in, the same rows as clean_logs.
-- uses: clean_logs
SELECT * FROM clean_logs
