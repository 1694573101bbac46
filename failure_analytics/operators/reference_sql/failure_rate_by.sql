-- Failure rate per frequency bin (lo, hi] on the edges 1.0, 1.5, ..., 3.5.
-- uses: clean_logs
WITH edges AS (
  SELECT [1.0, 1.5, 2.0, 2.5, 3.0, 3.5]::DOUBLE[] AS e
), spine AS (
  SELECT unnest(range(1, len(e))) AS b, e FROM edges
), counts AS (
  SELECT len(list_filter(e, lambda x: x < c.Frequency)) AS b, count(*) AS total, count_if(c.Result = 'FAIL') AS failures
  FROM clean_logs c, edges
  GROUP BY 1
)
SELECT printf('(%.1f, %.1f]', e[spine.b], e[spine.b + 1]) AS Frequency_bin,
       e[spine.b] AS Bin_Lo, e[spine.b + 1] AS Bin_Hi,
       CAST(coalesce(total, 0) AS BIGINT) AS Total, CAST(coalesce(failures, 0) AS BIGINT) AS Failures,
       round_even(failures / total * 100 * 100, 0) / 100 + 0.0 AS Failure_Rate_Pct
FROM spine LEFT JOIN counts ON spine.b = counts.b
ORDER BY spine.b
