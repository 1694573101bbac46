-- Failure rate per non-NULL Test_Name, in Test_Name order.
-- uses: clean_logs
SELECT Test_Name, CAST(count(*) AS BIGINT) AS Total, CAST(count_if(Result = 'FAIL') AS BIGINT) AS Failures,
       round_even(count_if(Result = 'FAIL') / count(*) * 100 * 100, 0) / 100 + 0.0 AS Failure_Rate_Pct
FROM clean_logs
WHERE Test_Name IS NOT NULL
GROUP BY Test_Name
ORDER BY Test_Name
