-- Rows past every check, with the normalised result; error codes as read.
-- uses: tagged_logs
SELECT v_Timestamp AS "Timestamp", Device_ID, Batch_ID, Test_Name, v_Voltage AS Voltage,
       v_Temperature AS Temperature, v_Frequency AS Frequency, s_Result AS Result, Error_Code,
       v_Execution_Time AS Execution_Time
FROM tagged_logs
WHERE Reject_Reason IS NULL
