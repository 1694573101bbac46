-- Failures per category with distinct codes and exact-decimal mean readings.
-- uses: classify_failures
WITH sums AS (
  SELECT Failure_Category, count(*) AS n, count(DISTINCT Error_Code) AS codes,
         sum(CAST(round(Temperature * 1000000000) AS HUGEINT)) AS st,
         sum(CAST(round(Voltage * 1000000000) AS HUGEINT)) AS sv
  FROM classify_failures
  GROUP BY Failure_Category
)
SELECT Failure_Category, CAST(n AS BIGINT) AS Count, CAST(codes AS BIGINT) AS Unique_Error_Codes,
       CAST(sign(st) * (abs(st) // (n * 100000000) + CASE WHEN 2 * (abs(st) % (n * 100000000)) > n * 100000000
            OR (2 * (abs(st) % (n * 100000000)) = n * 100000000 AND (abs(st) // (n * 100000000)) % 2 = 1)
            THEN 1 ELSE 0 END) AS DOUBLE) / 10 AS Avg_Temperature,
       CAST(sign(sv) * (abs(sv) // (n * 1000000) + CASE WHEN 2 * (abs(sv) % (n * 1000000)) > n * 1000000
            OR (2 * (abs(sv) % (n * 1000000)) = n * 1000000 AND (abs(sv) // (n * 1000000)) % 2 = 1)
            THEN 1 ELSE 0 END) AS DOUBLE) / 1000 AS Avg_Voltage
FROM sums
ORDER BY Count DESC, Failure_Category
