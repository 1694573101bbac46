-- After the whole log has streamed in, the same rows as weekly_rate.
-- uses: weekly_rate
SELECT * FROM weekly_rate
