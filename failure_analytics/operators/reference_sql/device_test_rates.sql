-- Counts and unrounded failure percentage per (Device_ID, Test_Name).
-- uses: clean_logs
SELECT Device_ID, Test_Name, CAST(count(*) AS BIGINT) AS Total, CAST(count_if(Result = 'FAIL') AS BIGINT) AS Failures,
       count_if(Result = 'FAIL') / count(*) * 100 AS Failure_Rate_Pct
FROM clean_logs
WHERE Device_ID IS NOT NULL AND Test_Name IS NOT NULL
GROUP BY 1, 2
