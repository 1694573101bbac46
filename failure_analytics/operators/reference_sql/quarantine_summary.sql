-- Rejected raw rows per reject reason and batch.
-- uses: quarantine_rejects
SELECT Reject_Reason, Batch_ID, count(*) AS Rejected_Rows
FROM quarantine_rejects
GROUP BY Reject_Reason, Batch_ID
ORDER BY Rejected_Rows DESC, Reject_Reason, Batch_ID NULLS FIRST
