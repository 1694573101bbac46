-- Point-biserial correlation of each reading with failure, graded by strength.
-- uses: clean_logs
WITH y AS (
  SELECT *, CASE WHEN Result = 'FAIL' THEN 1.0 ELSE 0.0 END AS f FROM clean_logs
), m AS (
  SELECT 1 AS o, 'Temperature' AS Feature, count(Temperature) AS n,
         CASE WHEN min(Temperature) < max(Temperature) AND min(f) < max(f)
              THEN covar_samp(Temperature, f) / (stddev_samp(Temperature) * stddev_samp(f)) END AS r FROM y
  UNION ALL
  SELECT 2, 'Voltage', count(Voltage),
         CASE WHEN min(Voltage) < max(Voltage) AND min(f) < max(f)
              THEN covar_samp(Voltage, f) / (stddev_samp(Voltage) * stddev_samp(f)) END FROM y
  UNION ALL
  SELECT 3, 'Frequency', count(Frequency),
         CASE WHEN min(Frequency) < max(Frequency) AND min(f) < max(f)
              THEN covar_samp(Frequency, f) / (stddev_samp(Frequency) * stddev_samp(f)) END FROM y
  UNION ALL
  SELECT 4, 'Execution_Time', count(Execution_Time),
         CASE WHEN min(Execution_Time) < max(Execution_Time) AND min(f) < max(f)
              THEN covar_samp(Execution_Time, f) / (stddev_samp(Execution_Time) * stddev_samp(f)) END FROM y
)
SELECT Feature, round_even(CASE WHEN r IS NOT NULL THEN greatest(-1.0, least(1.0, r)) END * 10000, 0) / 10000 + 0.0 AS Correlation,
       CASE WHEN abs(r) > 0.3 THEN 'Strong' WHEN abs(r) > 0.1 THEN 'Moderate' ELSE 'Weak' END AS Strength
FROM m
WHERE n >= 10
ORDER BY o
