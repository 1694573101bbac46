-- After the whole log has streamed in, the same rows as cleaning_report.
-- uses: cleaning_report
SELECT * FROM cleaning_report
