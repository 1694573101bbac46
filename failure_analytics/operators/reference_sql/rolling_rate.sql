-- Trailing 7-row mean of the two-decimal daily percentages, rounded half to even.
-- uses: daily_rate
WITH w AS (
  SELECT Date, sum(CAST(round(Failure_Rate_Pct * 100) AS HUGEINT)) OVER win AS s, count(*) OVER win AS n
  FROM daily_rate
  WINDOW win AS (ORDER BY Date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
)
SELECT Date, CAST(s // n + CASE WHEN 2 * (s % n) > n OR (2 * (s % n) = n AND (s // n) % 2 = 1)
                           THEN 1 ELSE 0 END AS DOUBLE) / 100 AS Rolling_7d_Pct
FROM w
ORDER BY Date
