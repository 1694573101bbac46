-- Failures per (Error_Code, Test_Name, Failure_Category) with mean readings,
-- each mean rounded half to even on its exact decimal value.
-- uses: classify_failures
WITH sums AS (
  SELECT Error_Code, Test_Name, Failure_Category, count(*) AS n,
         sum(CAST(round(Temperature * 1000000000) AS HUGEINT)) AS st,
         sum(CAST(round(Voltage * 1000000000) AS HUGEINT)) AS sv,
         sum(CAST(round(Execution_Time * 1000000000) AS HUGEINT)) AS se
  FROM classify_failures
  WHERE Test_Name IS NOT NULL
  GROUP BY Error_Code, Test_Name, Failure_Category
)
SELECT Error_Code, Test_Name, Failure_Category, CAST(n AS BIGINT) AS Count,
       CAST(sign(st) * (abs(st) // (n * 100000000) + CASE WHEN 2 * (abs(st) % (n * 100000000)) > n * 100000000
            OR (2 * (abs(st) % (n * 100000000)) = n * 100000000 AND (abs(st) // (n * 100000000)) % 2 = 1)
            THEN 1 ELSE 0 END) AS DOUBLE) / 10 AS Avg_Temperature,
       CAST(sign(sv) * (abs(sv) // (n * 1000000) + CASE WHEN 2 * (abs(sv) % (n * 1000000)) > n * 1000000
            OR (2 * (abs(sv) % (n * 1000000)) = n * 1000000 AND (abs(sv) // (n * 1000000)) % 2 = 1)
            THEN 1 ELSE 0 END) AS DOUBLE) / 1000 AS Avg_Voltage,
       CAST(sign(se) * (abs(se) // (n * 100000000) + CASE WHEN 2 * (abs(se) % (n * 100000000)) > n * 100000000
            OR (2 * (abs(se) % (n * 100000000)) = n * 100000000 AND (abs(se) // (n * 100000000)) % 2 = 1)
            THEN 1 ELSE 0 END) AS DOUBLE) / 10 AS Avg_Execution_Time
FROM sums
ORDER BY Count DESC, Error_Code, Test_Name, Failure_Category
