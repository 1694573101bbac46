-- The raw log as text with NA tokens as NULL.
-- uses: tagged_logs
SELECT "Timestamp", Device_ID, Batch_ID, Test_Name, Voltage, Temperature, Frequency, Result,
       Error_Code, Execution_Time
FROM tagged_logs
