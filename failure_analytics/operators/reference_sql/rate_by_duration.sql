-- Failure rate per (Execution_Time) bin (lo, hi] of the bin_edges table, every bin listed.
-- uses: clean_logs
WITH edges AS (
  SELECT max(Edges) AS e FROM bin_edges WHERE Column_Name = 'Execution_Time'
), spine AS (
  SELECT unnest(range(1, len(e))) AS b, e FROM edges WHERE len(e) >= 2
), binned AS (
  SELECT len(list_filter(e, lambda x: x < c.Execution_Time)) AS b, c.Result
  FROM clean_logs c, edges
), counts AS (
  SELECT b, count(*) AS total, count_if(Result = 'FAIL') AS failures
  FROM binned, edges WHERE b >= 1 AND b < len(e)
  GROUP BY b
)
SELECT printf('(%.0f, %.0f]', e[spine.b], e[spine.b + 1]) AS Execution_Time_bin,
       e[spine.b] AS Bin_Lo, e[spine.b + 1] AS Bin_Hi,
       CAST(coalesce(total, 0) AS BIGINT) AS Total, CAST(coalesce(failures, 0) AS BIGINT) AS Failures,
       round_even(failures / total * 100 * 100, 0) / 100 + 0.0 AS Failure_Rate_Pct
FROM spine LEFT JOIN counts ON spine.b = counts.b
ORDER BY spine.b
