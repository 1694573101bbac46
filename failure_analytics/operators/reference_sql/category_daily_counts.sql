-- Failures per calendar day and failure category, on the days a category fails.
-- uses: classify_failures
SELECT CAST("Timestamp" AS DATE) AS Date, Failure_Category, count(*) AS Daily_Failures
FROM classify_failures
GROUP BY 1, 2
ORDER BY Date, Failure_Category
