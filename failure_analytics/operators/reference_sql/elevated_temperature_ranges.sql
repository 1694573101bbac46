-- Temperature bins whose rounded rate exceeds 1.5 times the overall rate.
-- uses: rate_by_temperature, executive_summary
SELECT t.* FROM rate_by_temperature t, executive_summary e
WHERE t.Failure_Rate_Pct > 1.5 * e.Overall_Failure_Rate_Pct
ORDER BY t.Bin_Lo
