-- After the whole log has streamed in, the same rows as device_zscores.
-- uses: device_zscores
SELECT * FROM device_zscores
