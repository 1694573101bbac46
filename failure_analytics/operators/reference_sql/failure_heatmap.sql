-- Unrounded failure percentage per (Test_Name, Batch_ID) pair that occurs.
-- uses: clean_logs
SELECT Test_Name, Batch_ID, count_if(Result = 'FAIL') / count(*) * 100 AS Failure_Rate_Pct
FROM clean_logs
WHERE Test_Name IS NOT NULL AND Batch_ID IS NOT NULL
GROUP BY 1, 2
ORDER BY 1, 2
