-- Trend job: the row count of each table it writes.
-- uses: daily_rate, weekly_rate, batch_comparison, weekly_rate_by_test
SELECT 'daily_rate' AS Table_Name, CAST(count(*) AS BIGINT) AS Row_Count FROM daily_rate
UNION ALL SELECT 'rolling_7d' AS Table_Name, CAST(count(*) AS BIGINT) AS Row_Count FROM daily_rate
UNION ALL SELECT 'rolling_14d' AS Table_Name, CAST(count(*) AS BIGINT) AS Row_Count FROM daily_rate
UNION ALL SELECT 'weekly_rate' AS Table_Name, CAST(count(*) AS BIGINT) AS Row_Count FROM weekly_rate
UNION ALL SELECT 'batch_comparison' AS Table_Name, CAST(count(*) AS BIGINT) AS Row_Count FROM batch_comparison
UNION ALL SELECT 'weekly_rate_by_test' AS Table_Name, CAST(count(*) AS BIGINT) AS Row_Count FROM weekly_rate_by_test
