-- Failures with the category of their exact error code, else 'Unknown'.
-- uses: clean_logs
SELECT c.*, coalesce(t.Failure_Category, 'Unknown') AS Failure_Category
FROM clean_logs c LEFT JOIN error_taxonomy t ON c.Error_Code = t.Error_Code
WHERE c.Result = 'FAIL'
