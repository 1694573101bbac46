-- Daily rate with its trailing 7- and 14-row means of the two-decimal percentages.
-- uses: daily_rate
WITH w AS (
  SELECT *,
         sum(CAST(round(Failure_Rate_Pct * 100) AS HUGEINT)) OVER w7 AS s7, count(*) OVER w7 AS n7,
         sum(CAST(round(Failure_Rate_Pct * 100) AS HUGEINT)) OVER w14 AS s14, count(*) OVER w14 AS n14
  FROM daily_rate
  WINDOW w7 AS (ORDER BY Date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW),
         w14 AS (ORDER BY Date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW)
)
SELECT Date, Total, Failures, Failure_Rate_Pct,
       CAST(s7 // n7 + CASE WHEN 2 * (s7 % n7) > n7 OR (2 * (s7 % n7) = n7 AND (s7 // n7) % 2 = 1)
                       THEN 1 ELSE 0 END AS DOUBLE) / 100 AS Rolling_7d_Pct,
       CAST(s14 // n14 + CASE WHEN 2 * (s14 % n14) > n14 OR (2 * (s14 % n14) = n14 AND (s14 // n14) % 2 = 1)
                         THEN 1 ELSE 0 END AS DOUBLE) / 100 AS Rolling_14d_Pct
FROM w
ORDER BY Date
