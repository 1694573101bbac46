-- Raw rows with a missing error code as ''.
-- uses: tagged_logs
SELECT "Timestamp", Device_ID, Batch_ID, Test_Name, Voltage, Temperature, Frequency, Result,
       coalesce(Error_Code, '') AS Error_Code, Execution_Time
FROM tagged_logs
