-- Failure rate per (Test_Name, Batch_ID) with its standard score among the batches of
-- the same test (sample std) and a two-sided |z| > 2.5 flag on the unrounded score.
-- uses: clean_logs
WITH g AS (
  SELECT Test_Name, Batch_ID, CAST(count(*) AS BIGINT) AS Total,
         CAST(count_if(Result = 'FAIL') AS BIGINT) AS Failures,
         count_if(Result = 'FAIL') / count(*) AS Failure_Rate
  FROM clean_logs
  WHERE Batch_ID IS NOT NULL AND Test_Name IS NOT NULL
  GROUP BY Test_Name, Batch_ID
), s AS (
  SELECT Test_Name, avg(Failure_Rate) AS mu, stddev_samp(Failure_Rate) AS sd, min(Failure_Rate) AS lo,
         max(Failure_Rate) AS hi, count(*) AS n
  FROM g
  GROUP BY Test_Name
), z AS (
  SELECT g.*, CASE WHEN n >= 2 AND lo < hi THEN (Failure_Rate - mu) / sd END AS z
  FROM g JOIN s ON g.Test_Name = s.Test_Name
)
SELECT Test_Name, Batch_ID, Total, Failures, Failure_Rate, round_even(z * 1000, 0) / 1000 + 0.0 AS Z_Score,
       coalesce(abs(z) > 2.5, false) AS Is_Anomaly
FROM z
ORDER BY Test_Name, Batch_ID
