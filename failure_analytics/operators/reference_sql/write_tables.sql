-- The clean log and the cleaning audit, each written as Parquet and as CSV.
-- uses: clean_logs, cleaning_report
SELECT 'clean_logs' AS Table_Name, 'parquet' AS Format, CAST(count(*) AS BIGINT) AS Row_Count FROM clean_logs
UNION ALL SELECT 'clean_logs', 'csv', CAST(count(*) AS BIGINT) FROM clean_logs
UNION ALL SELECT 'cleaning_report', 'parquet', CAST(count(*) AS BIGINT) FROM cleaning_report
UNION ALL SELECT 'cleaning_report', 'csv', CAST(count(*) AS BIGINT) FROM cleaning_report
