-- Temperature-bin rates against the unweighted mean of the non-empty bins' rates.
-- uses: rate_by_temperature
WITH m AS (
  SELECT CAST(sum(CAST(round(Failure_Rate_Pct * 100) AS HUGEINT)) AS DOUBLE) / (count(Failure_Rate_Pct) * 100.0) AS g
  FROM rate_by_temperature
)
SELECT Temperature_bin, Failure_Rate_Pct, g AS Group_Mean_Pct
FROM rate_by_temperature, m
ORDER BY Bin_Lo
