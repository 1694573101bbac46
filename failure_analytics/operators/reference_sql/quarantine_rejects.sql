-- Rejected raw rows as read, with the first check they failed.
-- uses: tagged_logs
SELECT "Timestamp", Device_ID, Batch_ID, Test_Name, Voltage, Temperature, Frequency, Result,
       Error_Code, Execution_Time, Reject_Reason
FROM tagged_logs
WHERE Reject_Reason IS NOT NULL
