-- The ten most frequent error-code and test groups, ranked and labelled.
-- uses: error_summary
SELECT CAST(row_number() OVER (ORDER BY Count DESC, Error_Code, Test_Name, Failure_Category) AS INTEGER) AS Rank,
       Error_Code, Test_Name, Failure_Category, Count,
       Error_Code || ' (' || Test_Name || ')' AS Label
FROM error_summary
ORDER BY Rank
LIMIT 10
