-- The first ten clean rows in time order.
-- uses: clean_logs
SELECT * FROM clean_logs
ORDER BY "Timestamp" NULLS FIRST, Device_ID NULLS FIRST, Batch_ID NULLS FIRST, Test_Name NULLS FIRST,
         Result NULLS FIRST, Error_Code NULLS FIRST, Voltage NULLS FIRST, Temperature NULLS FIRST,
         Frequency NULLS FIRST, Execution_Time NULLS FIRST
LIMIT 10
