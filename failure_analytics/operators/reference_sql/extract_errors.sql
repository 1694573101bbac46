-- Error-extraction job: the row count of each table it writes.
-- uses: classify_failures, error_summary, category_summary
SELECT 'classify_failures' AS Table_Name, CAST(count(*) AS BIGINT) AS Row_Count FROM classify_failures
UNION ALL SELECT 'error_summary' AS Table_Name, CAST(count(*) AS BIGINT) AS Row_Count FROM error_summary
UNION ALL SELECT 'category_summary' AS Table_Name, CAST(count(*) AS BIGINT) AS Row_Count FROM category_summary
