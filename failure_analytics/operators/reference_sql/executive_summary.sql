-- Headline figures of the clean log.
-- uses: clean_logs
SELECT CAST(count(*) AS BIGINT) AS Total_Records, CAST(count(DISTINCT Device_ID) AS BIGINT) AS Unique_Devices,
       CAST(count_if(Result = 'FAIL') AS BIGINT) AS Total_Failures,
       coalesce(count_if(Result = 'FAIL') / nullif(count(*), 0) * 100, 0.0) AS Overall_Failure_Rate_Pct,
       CAST(min("Timestamp") AS DATE) AS First_Date, CAST(max("Timestamp") AS DATE) AS Last_Date,
       CAST(count(DISTINCT Test_Name) AS BIGINT) AS Unique_Tests, CAST(count(DISTINCT Batch_ID) AS BIGINT) AS Unique_Batches
FROM clean_logs
