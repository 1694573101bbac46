-- Failure rate per non-NULL Batch_ID, in Batch_ID order.
-- uses: clean_logs
SELECT Batch_ID, CAST(count(*) AS BIGINT) AS Total, CAST(count_if(Result = 'FAIL') AS BIGINT) AS Failures,
       round_even(count_if(Result = 'FAIL') / count(*) * 100 * 100, 0) / 100 + 0.0 AS Failure_Rate_Pct
FROM clean_logs
WHERE Batch_ID IS NOT NULL
GROUP BY Batch_ID
ORDER BY Batch_ID
