-- The test with the highest rounded failure rate, ties to the first name.
-- uses: rate_by_test
SELECT * FROM rate_by_test ORDER BY Failure_Rate_Pct DESC, Test_Name LIMIT 1
