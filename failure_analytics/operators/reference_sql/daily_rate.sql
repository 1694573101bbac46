-- Failure rate per calendar day with clean rows.
-- uses: clean_logs
SELECT CAST("Timestamp" AS DATE) AS Date, CAST(count(*) AS BIGINT) AS Total,
       CAST(count_if(Result = 'FAIL') AS BIGINT) AS Failures,
       round_even(count_if(Result = 'FAIL') / count(*) * 100 * 100, 0) / 100 + 0.0 AS Failure_Rate_Pct
FROM clean_logs
GROUP BY 1
ORDER BY 1
