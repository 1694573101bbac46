-- Failure rate per Device_ID with its standard score over all groups (sample std)
-- and a two-sided |z| > 3.0 flag on the unrounded score.
-- uses: clean_logs
WITH g AS (
  SELECT Device_ID, CAST(count(*) AS BIGINT) AS Total, CAST(count_if(Result = 'FAIL') AS BIGINT) AS Failures,
         count_if(Result = 'FAIL') / count(*) AS Failure_Rate
  FROM clean_logs
  WHERE Device_ID IS NOT NULL
  GROUP BY Device_ID
  HAVING count(*) >= 3
), s AS (
  SELECT avg(Failure_Rate) AS mu, stddev_samp(Failure_Rate) AS sd, min(Failure_Rate) AS lo,
         max(Failure_Rate) AS hi, count(*) AS n
  FROM g
), z AS (
  SELECT g.*, CASE WHEN n >= 2 AND lo < hi THEN (Failure_Rate - mu) / sd END AS z FROM g, s
)
SELECT Device_ID, Total, Failures, Failure_Rate, round_even(z * 1000, 0) / 1000 + 0.0 AS Z_Score,
       coalesce(abs(z) > 3.0, false) AS Is_Outlier
FROM z
ORDER BY Device_ID
