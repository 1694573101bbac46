-- Full analysis job: the row count of every table it writes.
-- uses: clean_logs, cleaning_report, classify_failures, error_summary, category_summary, category_share, rate_by_temperature, rate_by_voltage, rate_by_batch, rate_by_test, rate_by_duration, feature_correlations, batch_zscores, anomalous_batches, spike_bands, spike_days, device_zscores, outlier_devices, daily_rate, rolling_rate, weekly_rate, batch_comparison, weekly_rate_by_test, failure_heatmap, device_test_rates, rate_distribution, daily_trend, executive_summary, worst_test, flagged_batches, key_findings
SELECT 'clean_logs' AS Table_Name, CAST(count(*) AS BIGINT) AS Row_Count FROM clean_logs
UNION ALL SELECT 'cleaning_report' AS Table_Name, CAST(count(*) AS BIGINT) AS Row_Count FROM cleaning_report
UNION ALL SELECT 'classify_failures' AS Table_Name, CAST(count(*) AS BIGINT) AS Row_Count FROM classify_failures
UNION ALL SELECT 'error_summary' AS Table_Name, CAST(count(*) AS BIGINT) AS Row_Count FROM error_summary
UNION ALL SELECT 'category_summary' AS Table_Name, CAST(count(*) AS BIGINT) AS Row_Count FROM category_summary
UNION ALL SELECT 'category_share' AS Table_Name, CAST(count(*) AS BIGINT) AS Row_Count FROM category_share
UNION ALL SELECT 'rate_by_temperature' AS Table_Name, CAST(count(*) AS BIGINT) AS Row_Count FROM rate_by_temperature
UNION ALL SELECT 'rate_by_voltage' AS Table_Name, CAST(count(*) AS BIGINT) AS Row_Count FROM rate_by_voltage
UNION ALL SELECT 'rate_by_batch' AS Table_Name, CAST(count(*) AS BIGINT) AS Row_Count FROM rate_by_batch
UNION ALL SELECT 'rate_by_test' AS Table_Name, CAST(count(*) AS BIGINT) AS Row_Count FROM rate_by_test
UNION ALL SELECT 'rate_by_duration' AS Table_Name, CAST(count(*) AS BIGINT) AS Row_Count FROM rate_by_duration
UNION ALL SELECT 'feature_correlations' AS Table_Name, CAST(count(*) AS BIGINT) AS Row_Count FROM feature_correlations
UNION ALL SELECT 'correlation_significance' AS Table_Name, CAST(count(*) AS BIGINT) AS Row_Count FROM feature_correlations
UNION ALL SELECT 'batch_zscores' AS Table_Name, CAST(count(*) AS BIGINT) AS Row_Count FROM batch_zscores
UNION ALL SELECT 'anomalous_batches' AS Table_Name, CAST(count(*) AS BIGINT) AS Row_Count FROM anomalous_batches
UNION ALL SELECT 'spike_bands' AS Table_Name, CAST(count(*) AS BIGINT) AS Row_Count FROM spike_bands
UNION ALL SELECT 'spike_days' AS Table_Name, CAST(count(*) AS BIGINT) AS Row_Count FROM spike_days
UNION ALL SELECT 'device_zscores' AS Table_Name, CAST(count(*) AS BIGINT) AS Row_Count FROM device_zscores
UNION ALL SELECT 'outlier_devices' AS Table_Name, CAST(count(*) AS BIGINT) AS Row_Count FROM outlier_devices
UNION ALL SELECT 'daily_rate' AS Table_Name, CAST(count(*) AS BIGINT) AS Row_Count FROM daily_rate
UNION ALL SELECT 'rolling_rate' AS Table_Name, CAST(count(*) AS BIGINT) AS Row_Count FROM rolling_rate
UNION ALL SELECT 'weekly_rate' AS Table_Name, CAST(count(*) AS BIGINT) AS Row_Count FROM weekly_rate
UNION ALL SELECT 'batch_comparison' AS Table_Name, CAST(count(*) AS BIGINT) AS Row_Count FROM batch_comparison
UNION ALL SELECT 'weekly_rate_by_test' AS Table_Name, CAST(count(*) AS BIGINT) AS Row_Count FROM weekly_rate_by_test
UNION ALL SELECT 'failure_heatmap' AS Table_Name, CAST(count(*) AS BIGINT) AS Row_Count FROM failure_heatmap
UNION ALL SELECT 'device_test_rates' AS Table_Name, CAST(count(*) AS BIGINT) AS Row_Count FROM device_test_rates
UNION ALL SELECT 'rate_distribution' AS Table_Name, CAST(count(*) AS BIGINT) AS Row_Count FROM rate_distribution
UNION ALL SELECT 'daily_trend' AS Table_Name, CAST(count(*) AS BIGINT) AS Row_Count FROM daily_trend
UNION ALL SELECT 'executive_summary' AS Table_Name, CAST(count(*) AS BIGINT) AS Row_Count FROM executive_summary
UNION ALL SELECT 'worst_test' AS Table_Name, CAST(count(*) AS BIGINT) AS Row_Count FROM worst_test
UNION ALL SELECT 'flagged_batches' AS Table_Name, CAST(count(*) AS BIGINT) AS Row_Count FROM flagged_batches
UNION ALL SELECT 'key_findings' AS Table_Name, CAST(count(*) AS BIGINT) AS Row_Count FROM key_findings
