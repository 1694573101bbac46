-- Anomaly-detection job: the row count of each table it writes.
-- uses: batch_zscores, anomalous_batches, spike_bands, spike_days, device_zscores, outlier_devices
SELECT 'batch_zscores' AS Table_Name, CAST(count(*) AS BIGINT) AS Row_Count FROM batch_zscores
UNION ALL SELECT 'anomalous_batches' AS Table_Name, CAST(count(*) AS BIGINT) AS Row_Count FROM anomalous_batches
UNION ALL SELECT 'spike_bands' AS Table_Name, CAST(count(*) AS BIGINT) AS Row_Count FROM spike_bands
UNION ALL SELECT 'spike_days' AS Table_Name, CAST(count(*) AS BIGINT) AS Row_Count FROM spike_days
UNION ALL SELECT 'device_zscores' AS Table_Name, CAST(count(*) AS BIGINT) AS Row_Count FROM device_zscores
UNION ALL SELECT 'outlier_devices' AS Table_Name, CAST(count(*) AS BIGINT) AS Row_Count FROM outlier_devices
