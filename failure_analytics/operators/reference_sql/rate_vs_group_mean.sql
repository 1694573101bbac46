-- Batch rates against the unweighted mean of the rounded batch rates.
-- uses: rate_by_batch
WITH m AS (
  SELECT CAST(sum(CAST(round(Failure_Rate_Pct * 100) AS HUGEINT)) AS DOUBLE) / (count(Failure_Rate_Pct) * 100.0) AS g
  FROM rate_by_batch
)
SELECT Batch_ID, Failure_Rate_Pct, g AS Group_Mean_Pct, coalesce(Failure_Rate_Pct > 2.0 * g, false) AS Is_Highlighted
FROM rate_by_batch, m
ORDER BY Batch_ID
