-- Failures per error code and ISO week, and the change from the calendar week before.
-- uses: extract_failures
WITH weekly AS (
  SELECT Error_Code, CAST(date_trunc('week', "Timestamp") AS DATE) AS monday, count(*) AS n
  FROM extract_failures
  GROUP BY 1, 2
)
SELECT a.Error_Code, CAST(isoyear(a.monday) AS INTEGER) AS Year, CAST(week(a.monday) AS INTEGER) AS Week,
       CAST(a.n AS BIGINT) AS Failures, CAST(a.n - coalesce(b.n, 0) AS BIGINT) AS Change
FROM weekly a LEFT JOIN weekly b ON a.Error_Code = b.Error_Code AND b.monday = a.monday - 7
ORDER BY 1, 2, 3
