-- Failure rate per ISO week-numbering year and ISO week.
-- uses: clean_logs
SELECT CAST(isoyear("Timestamp") AS INTEGER) AS Year, CAST(week("Timestamp") AS INTEGER) AS Week,
       CAST(count(*) AS BIGINT) AS Total, CAST(count_if(Result = 'FAIL') AS BIGINT) AS Failures,
       round_even(count_if(Result = 'FAIL') / count(*) * 100 * 100, 0) / 100 + 0.0 AS Failure_Rate_Pct
FROM clean_logs
GROUP BY 1, 2
ORDER BY 1, 2
