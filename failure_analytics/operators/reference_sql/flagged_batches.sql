-- Batch comparison flagged at more than twice the overall rate.
-- uses: batch_comparison, executive_summary
SELECT b.*, coalesce(b.Failure_Rate_Pct > 2.0 * e.Overall_Failure_Rate_Pct, false) AS Is_Elevated
FROM batch_comparison b, executive_summary e
ORDER BY b.Batch_ID
