-- Dashboard job: the row count of each chart table it writes.
-- uses: failure_heatmap, error_summary, category_share, rate_by_temperature, rate_by_voltage, rate_vs_group_mean, daily_trend, spike_bands, feature_correlations, rate_distribution
SELECT 'failure_heatmap' AS Table_Name, CAST(count(*) AS BIGINT) AS Row_Count FROM failure_heatmap
UNION ALL SELECT 'top_error_codes' AS Table_Name, CAST(count(*) AS BIGINT) AS Row_Count FROM (SELECT * FROM error_summary LIMIT 15)
UNION ALL SELECT 'category_share' AS Table_Name, CAST(count(*) AS BIGINT) AS Row_Count FROM category_share
UNION ALL SELECT 'rate_by_temperature' AS Table_Name, CAST(count(*) AS BIGINT) AS Row_Count FROM rate_by_temperature
UNION ALL SELECT 'rate_by_voltage' AS Table_Name, CAST(count(*) AS BIGINT) AS Row_Count FROM rate_by_voltage
UNION ALL SELECT 'rate_vs_group_mean' AS Table_Name, CAST(count(*) AS BIGINT) AS Row_Count FROM rate_vs_group_mean
UNION ALL SELECT 'daily_trend' AS Table_Name, CAST(count(*) AS BIGINT) AS Row_Count FROM daily_trend
UNION ALL SELECT 'spike_bands' AS Table_Name, CAST(count(*) AS BIGINT) AS Row_Count FROM spike_bands
UNION ALL SELECT 'correlation_significance' AS Table_Name, CAST(count(*) AS BIGINT) AS Row_Count FROM feature_correlations
UNION ALL SELECT 'rate_distribution' AS Table_Name, CAST(count(*) AS BIGINT) AS Row_Count FROM rate_distribution
