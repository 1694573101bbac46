-- The ten worst outlier devices with their rank.
-- uses: outlier_devices
SELECT CAST(row_number() OVER (ORDER BY Failure_Rate DESC, Device_ID) AS INTEGER) AS Rank, *
FROM outlier_devices
ORDER BY Rank
LIMIT 10
