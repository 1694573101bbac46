-- After the whole log has streamed in, the same rows as daily_rate.
-- uses: daily_rate
SELECT * FROM daily_rate
