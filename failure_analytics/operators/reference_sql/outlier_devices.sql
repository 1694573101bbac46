-- Outlier devices, worst rate first.
-- uses: device_zscores
SELECT * FROM device_zscores WHERE Is_Outlier ORDER BY Failure_Rate DESC, Device_ID
