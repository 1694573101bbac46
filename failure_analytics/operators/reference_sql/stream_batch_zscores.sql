-- After the whole log has streamed in, the same rows as batch_zscores.
-- uses: batch_zscores
SELECT * FROM batch_zscores
