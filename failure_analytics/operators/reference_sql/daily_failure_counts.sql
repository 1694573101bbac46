-- Failures per calendar day from the first to the last failure day, gaps as 0.
-- uses: clean_logs
WITH f AS (
  SELECT CAST("Timestamp" AS DATE) AS d, count(*) AS n FROM clean_logs WHERE Result = 'FAIL' GROUP BY 1
), spine AS (
  SELECT CAST(unnest(generate_series(min(d), max(d), INTERVAL 1 DAY)) AS DATE) AS d FROM f HAVING count(*) > 0
)
SELECT spine.d AS Date, CAST(coalesce(f.n, 0) AS BIGINT) AS Daily_Failures
FROM spine LEFT JOIN f ON spine.d = f.d
ORDER BY Date
