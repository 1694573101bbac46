-- Daily failure counts with a trailing 7-day mean, an upper band of mean + 2.5
-- sample std (0 for one day) and a spike flag compared unrounded.
-- uses: daily_failure_counts
WITH w AS (
  SELECT Date, Daily_Failures,
         avg(Daily_Failures) OVER win AS mu,
         coalesce(stddev_samp(Daily_Failures) OVER win, 0.0) AS sd,
         CAST(sum(Daily_Failures) OVER win AS HUGEINT) * 10 AS s10,
         count(*) OVER win AS n
  FROM daily_failure_counts
  WINDOW win AS (ORDER BY Date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
), averaged AS (
  SELECT Date, Daily_Failures, sd, mu + 2.5 * sd AS upper,
         CAST(s10 // n + CASE WHEN 2 * (s10 % n) > n OR (2 * (s10 % n) = n AND (s10 // n) % 2 = 1)
              THEN 1 ELSE 0 END AS DOUBLE) / 10 AS Moving_Avg
  FROM w
), banded AS (
  SELECT *, CASE WHEN sd = 0 THEN Moving_Avg ELSE round_even(upper * 10, 0) / 10 + 0.0 END AS Upper_Bound
  FROM averaged
)
SELECT Date, Daily_Failures, Moving_Avg, Upper_Bound, Daily_Failures > upper AS Is_Spike
FROM banded
ORDER BY Date
