-- After the whole log has streamed in, the same rows as spike_days.
-- uses: spike_days
SELECT * FROM spike_days
