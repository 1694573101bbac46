-- The failed clean rows.
-- uses: clean_logs
SELECT * FROM clean_logs WHERE Result = 'FAIL'
