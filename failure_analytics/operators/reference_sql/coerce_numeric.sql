-- Raw rows with the four readings as doubles (NULL when not a number).
-- uses: tagged_logs
SELECT "Timestamp", Device_ID, Batch_ID, Test_Name, v_Voltage AS Voltage,
       v_Temperature AS Temperature, v_Frequency AS Frequency, Result, Error_Code,
       v_Execution_Time AS Execution_Time
FROM tagged_logs
