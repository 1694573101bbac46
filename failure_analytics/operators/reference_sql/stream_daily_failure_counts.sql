-- After the whole log has streamed in, the same rows as daily_failure_counts on days with failures.
-- uses: daily_failure_counts
SELECT * FROM daily_failure_counts WHERE Daily_Failures > 0
