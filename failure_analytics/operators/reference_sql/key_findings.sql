-- Four rule-based findings: worst test, hot temperature bins, anomalous batches
-- and strongly correlated readings; Subject is NULL when a rule does not fire.
-- uses: worst_test, rate_by_temperature, executive_summary, anomalous_batches, feature_correlations
WITH f1 AS (
  SELECT count(*) > 0 AS t, first(Test_Name) AS s FROM worst_test
), f2 AS (
  SELECT count_if(r.Failure_Rate_Pct > 2.0 * e.Overall_Failure_Rate_Pct) > 0 AS t,
         string_agg(r.Temperature_bin, ', ' ORDER BY r.Bin_Lo)
           FILTER (WHERE r.Failure_Rate_Pct > 2.0 * e.Overall_Failure_Rate_Pct) AS s
  FROM rate_by_temperature r, executive_summary e
), f3 AS (
  SELECT count(*) > 0 AS t, string_agg(Batch_ID, ', ' ORDER BY Batch_ID) AS s FROM anomalous_batches
), f4 AS (
  SELECT count_if(Strength = 'Strong') > 0 AS t,
         string_agg(Feature, ', ' ORDER BY list_position(['Temperature', 'Voltage', 'Frequency', 'Execution_Time'], Feature))
           FILTER (WHERE Strength = 'Strong') AS s
  FROM feature_correlations
)
SELECT 1 AS Finding_No, 'highest_failure_test' AS Rule, t AS Triggered, CASE WHEN t THEN s END AS Subject FROM f1
UNION ALL SELECT 2, 'high_temperature', t, CASE WHEN t THEN s END FROM f2
UNION ALL SELECT 3, 'anomalous_batches', t, CASE WHEN t THEN s END FROM f3
UNION ALL SELECT 4, 'strong_correlation', t, CASE WHEN t THEN s END FROM f4
ORDER BY Finding_No
