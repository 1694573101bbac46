-- Batches flagged by z-score, with their rate in percent.
-- uses: batch_zscores
SELECT *, round_even(Failure_Rate * 100 * 100, 0) / 100 + 0.0 AS Failure_Rate_Pct
FROM batch_zscores
WHERE Is_Anomaly
ORDER BY Batch_ID
