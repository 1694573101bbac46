-- Failure rate per test and ISO week number, years merged.
-- uses: clean_logs
SELECT CAST(week("Timestamp") AS INTEGER) AS Week, CAST(count(*) AS BIGINT) AS Total,
       CAST(count_if(Result = 'FAIL') AS BIGINT) AS Failures,
       round_even(count_if(Result = 'FAIL') / count(*) * 100 * 100, 0) / 100 + 0.0 AS Failure_Rate_Pct,
       Test_Name
FROM clean_logs
WHERE Test_Name IS NOT NULL
GROUP BY Test_Name, 1
ORDER BY Test_Name, Week
