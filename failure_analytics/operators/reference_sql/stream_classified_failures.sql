-- After the whole log has streamed in, the same rows as classify_failures.
-- uses: classify_failures
SELECT * FROM classify_failures
