-- Each category's share of all failures in percent, 1 decimal half to even.
-- uses: category_summary
SELECT Failure_Category, Count,
       round_even(Count / (SELECT sum(Count) FROM category_summary) * 100.0 * 10, 0) / 10 + 0.0 AS Share_Pct
FROM category_summary
