-- Rows removed by each check (first failed check only) and rows kept.
-- uses: tagged_logs
SELECT CAST(count_if(Reject_Reason = 'missing_value') AS BIGINT) AS rows_with_missing_values,
       CAST(count_if(Reject_Reason = 'out_of_range') AS BIGINT) AS rows_out_of_range,
       CAST(count_if(Reject_Reason = 'bad_timestamp') AS BIGINT) AS rows_bad_timestamp,
       CAST(count_if(Reject_Reason = 'invalid_result') AS BIGINT) AS rows_invalid_result,
       CAST(count_if(Reject_Reason IS NOT NULL) AS BIGINT) AS rows_removed,
       CAST(count_if(Reject_Reason IS NULL) AS BIGINT) AS rows_remaining
FROM tagged_logs
