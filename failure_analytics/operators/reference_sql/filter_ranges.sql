-- Rows past the missing and range checks.
-- uses: tagged_logs
SELECT "Timestamp", Device_ID, Batch_ID, Test_Name, v_Voltage AS Voltage,
       v_Temperature AS Temperature, v_Frequency AS Frequency, Result, Error_Code,
       v_Execution_Time AS Execution_Time
FROM tagged_logs
WHERE Reject_Reason IS NULL OR Reject_Reason IN ('bad_timestamp', 'invalid_result')
