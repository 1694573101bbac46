-- Box statistics per test of per-device failure percentages: quartiles
-- interpolated at position p * (N - 1), whiskers at the furthest values within
-- 1.5 IQR of the box (never inside it) and the count of values beyond.
-- uses: device_test_rates
WITH ranked AS (
  SELECT Test_Name, Failure_Rate_Pct AS x,
         row_number() OVER (PARTITION BY Test_Name ORDER BY Failure_Rate_Pct) - 1 AS r,
         count(*) OVER (PARTITION BY Test_Name) AS n
  FROM device_test_rates
), positions AS (
  SELECT DISTINCT Test_Name, n, p, (n - 1) * p AS pos
  FROM ranked, (SELECT unnest([0.25, 0.5, 0.75]::DOUBLE[]) AS p)
), picked AS (
  SELECT q.Test_Name, q.n, q.p, q.pos,
         max(CASE WHEN r = floor(q.pos) THEN x END) AS xl,
         max(CASE WHEN r = ceil(q.pos) THEN x END) AS xh
  FROM positions q JOIN ranked USING (Test_Name)
  GROUP BY 1, 2, 3, 4
), quartiles AS (
  SELECT Test_Name, n,
         max(CASE WHEN p = 0.25 THEN v END) AS Q1,
         max(CASE WHEN p = 0.5 THEN v END) AS Median,
         max(CASE WHEN p = 0.75 THEN v END) AS Q3
  FROM (
    SELECT *, CASE WHEN floor(pos) = ceil(pos) OR xl = xh THEN xl
                   ELSE (ceil(pos) - pos) * xl + (pos - floor(pos)) * xh END AS v
    FROM picked
  )
  GROUP BY 1, 2
), fenced AS (
  SELECT *, Q1 - 1.5 * (Q3 - Q1) AS lo_fence, Q3 + 1.5 * (Q3 - Q1) AS hi_fence FROM quartiles
)
SELECT f.Test_Name, CAST(f.n AS BIGINT) AS N, Q1, Median, Q3,
       least(min(CASE WHEN x >= lo_fence THEN x END), Q1) AS Whisker_Lo,
       greatest(max(CASE WHEN x <= hi_fence THEN x END), Q3) AS Whisker_Hi,
       CAST(count_if(x < lo_fence OR x > hi_fence) AS BIGINT) AS Outliers
FROM fenced f JOIN ranked USING (Test_Name)
GROUP BY f.Test_Name, f.n, Q1, Median, Q3, lo_fence, hi_fence
ORDER BY f.Test_Name
