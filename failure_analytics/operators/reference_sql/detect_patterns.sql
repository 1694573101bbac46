-- Pattern-detection job: the row count of each table it writes.
-- uses: rate_by_temperature, rate_by_voltage, rate_by_batch, rate_by_test, rate_by_duration, feature_correlations
SELECT 'rate_by_temperature' AS Table_Name, CAST(count(*) AS BIGINT) AS Row_Count FROM rate_by_temperature
UNION ALL SELECT 'rate_by_voltage' AS Table_Name, CAST(count(*) AS BIGINT) AS Row_Count FROM rate_by_voltage
UNION ALL SELECT 'rate_by_batch' AS Table_Name, CAST(count(*) AS BIGINT) AS Row_Count FROM rate_by_batch
UNION ALL SELECT 'rate_by_test' AS Table_Name, CAST(count(*) AS BIGINT) AS Row_Count FROM rate_by_test
UNION ALL SELECT 'rate_by_duration' AS Table_Name, CAST(count(*) AS BIGINT) AS Row_Count FROM rate_by_duration
UNION ALL SELECT 'correlation_significance' AS Table_Name, CAST(count(*) AS BIGINT) AS Row_Count FROM feature_correlations
