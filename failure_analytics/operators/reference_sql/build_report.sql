-- Report job: the row count of each report table it writes.
-- uses: executive_summary, cleaning_report, top_error_codes, category_share, worst_test, feature_correlations, elevated_temperature_ranges, anomalous_batches, spike_days, outlier_devices, flagged_batches, key_findings
SELECT 'executive_summary' AS Table_Name, CAST(count(*) AS BIGINT) AS Row_Count FROM executive_summary
UNION ALL SELECT 'cleaning_report' AS Table_Name, CAST(count(*) AS BIGINT) AS Row_Count FROM cleaning_report
UNION ALL SELECT 'top_error_codes' AS Table_Name, CAST(count(*) AS BIGINT) AS Row_Count FROM top_error_codes
UNION ALL SELECT 'category_share' AS Table_Name, CAST(count(*) AS BIGINT) AS Row_Count FROM category_share
UNION ALL SELECT 'worst_test' AS Table_Name, CAST(count(*) AS BIGINT) AS Row_Count FROM worst_test
UNION ALL SELECT 'temperature_correlation' AS Table_Name, CAST(count(*) AS BIGINT) AS Row_Count FROM feature_correlations WHERE Feature = 'Temperature'
UNION ALL SELECT 'elevated_temperature_ranges' AS Table_Name, CAST(count(*) AS BIGINT) AS Row_Count FROM elevated_temperature_ranges
UNION ALL SELECT 'anomalous_batches' AS Table_Name, CAST(count(*) AS BIGINT) AS Row_Count FROM anomalous_batches
UNION ALL SELECT 'spike_days' AS Table_Name, CAST(count(*) AS BIGINT) AS Row_Count FROM spike_days
UNION ALL SELECT 'outlier_devices' AS Table_Name, CAST(count(*) AS BIGINT) AS Row_Count FROM outlier_devices
UNION ALL SELECT 'correlation_significance' AS Table_Name, CAST(count(*) AS BIGINT) AS Row_Count FROM feature_correlations
UNION ALL SELECT 'flagged_batches' AS Table_Name, CAST(count(*) AS BIGINT) AS Row_Count FROM flagged_batches
UNION ALL SELECT 'key_findings' AS Table_Name, CAST(count(*) AS BIGINT) AS Row_Count FROM key_findings
