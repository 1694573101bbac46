-- The clean log: raw rows that pass every check, with typed readings, parsed
-- timestamp, normalised result and missing error codes as ''.
-- uses: tagged_logs
SELECT v_Timestamp AS "Timestamp", Device_ID, Batch_ID, Test_Name,
       v_Voltage AS Voltage, v_Temperature AS Temperature, v_Frequency AS Frequency,
       s_Result AS Result, coalesce(Error_Code, '') AS Error_Code, v_Execution_Time AS Execution_Time
FROM tagged_logs
WHERE Reject_Reason IS NULL
