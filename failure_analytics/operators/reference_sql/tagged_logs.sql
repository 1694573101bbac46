-- Every raw row of test_logs with its typed values and the first validation
-- check it fails (NULL Reject_Reason for a clean row).
WITH na AS (
  SELECT
    CASE WHEN "Timestamp" IN ('', 'N/A', 'n/a', 'NA', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE "Timestamp" END AS "Timestamp",
    CASE WHEN "Device_ID" IN ('', 'N/A', 'n/a', 'NA', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE "Device_ID" END AS "Device_ID",
    CASE WHEN "Batch_ID" IN ('', 'N/A', 'n/a', 'NA', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE "Batch_ID" END AS "Batch_ID",
    CASE WHEN "Test_Name" IN ('', 'N/A', 'n/a', 'NA', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE "Test_Name" END AS "Test_Name",
    CASE WHEN "Voltage" IN ('', 'N/A', 'n/a', 'NA', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE "Voltage" END AS "Voltage",
    CASE WHEN "Temperature" IN ('', 'N/A', 'n/a', 'NA', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE "Temperature" END AS "Temperature",
    CASE WHEN "Frequency" IN ('', 'N/A', 'n/a', 'NA', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE "Frequency" END AS "Frequency",
    CASE WHEN "Result" IN ('', 'N/A', 'n/a', 'NA', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE "Result" END AS "Result",
    CASE WHEN "Error_Code" IN ('', 'N/A', 'n/a', 'NA', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE "Error_Code" END AS "Error_Code",
    CASE WHEN "Execution_Time" IN ('', 'N/A', 'n/a', 'NA', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE "Execution_Time" END AS "Execution_Time"
  FROM test_logs
), stripped AS (
  SELECT *,
    regexp_replace(Voltage, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS s_Voltage,
    regexp_replace(Temperature, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS s_Temperature,
    regexp_replace(Frequency, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS s_Frequency,
    regexp_replace(Execution_Time, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS s_Execution_Time,
    upper(regexp_replace(Result, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS s_Result
  FROM na
), typed AS (
  SELECT *,
    CASE WHEN regexp_full_match(s_Voltage, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
           OR regexp_full_match(lower(s_Voltage), '[+-]?(inf|infinity)')
         THEN TRY_CAST(s_Voltage AS DOUBLE) END AS v_Voltage,
    CASE WHEN regexp_full_match(s_Temperature, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
           OR regexp_full_match(lower(s_Temperature), '[+-]?(inf|infinity)')
         THEN TRY_CAST(s_Temperature AS DOUBLE) END AS v_Temperature,
    CASE WHEN regexp_full_match(s_Frequency, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
           OR regexp_full_match(lower(s_Frequency), '[+-]?(inf|infinity)')
         THEN TRY_CAST(s_Frequency AS DOUBLE) END AS v_Frequency,
    CASE WHEN regexp_full_match(s_Execution_Time, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
           OR regexp_full_match(lower(s_Execution_Time), '[+-]?(inf|infinity)')
         THEN TRY_CAST(s_Execution_Time AS DOUBLE) END AS v_Execution_Time,
    CASE WHEN regexp_full_match("Timestamp", '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
         THEN try_strptime("Timestamp", '%Y-%m-%d %H:%M:%S') END AS v_Timestamp
  FROM stripped
), bounds AS (
  SELECT
    coalesce(max(CASE WHEN Column_Name = 'Voltage' THEN Min_Value END), 0.5) AS lo_Voltage,
    coalesce(max(CASE WHEN Column_Name = 'Voltage' THEN Max_Value END), 2.0) AS hi_Voltage,
    coalesce(max(CASE WHEN Column_Name = 'Temperature' THEN Min_Value END), -40.0) AS lo_Temperature,
    coalesce(max(CASE WHEN Column_Name = 'Temperature' THEN Max_Value END), 150.0) AS hi_Temperature,
    coalesce(max(CASE WHEN Column_Name = 'Frequency' THEN Min_Value END), 0.5) AS lo_Frequency,
    coalesce(max(CASE WHEN Column_Name = 'Frequency' THEN Max_Value END), 5.0) AS hi_Frequency,
    coalesce(max(CASE WHEN Column_Name = 'Execution_Time' THEN Min_Value END), 0.0) AS lo_Execution_Time,
    coalesce(max(CASE WHEN Column_Name = 'Execution_Time' THEN Max_Value END), 10000.0) AS hi_Execution_Time
  FROM valid_ranges
)
SELECT typed.*,
  CASE WHEN v_Voltage IS NULL OR v_Temperature IS NULL OR v_Frequency IS NULL OR v_Execution_Time IS NULL THEN 'missing_value'
       WHEN NOT (isfinite(v_Voltage) AND v_Voltage BETWEEN lo_Voltage AND hi_Voltage AND isfinite(v_Temperature) AND v_Temperature BETWEEN lo_Temperature AND hi_Temperature AND isfinite(v_Frequency) AND v_Frequency BETWEEN lo_Frequency AND hi_Frequency AND isfinite(v_Execution_Time) AND v_Execution_Time BETWEEN lo_Execution_Time AND hi_Execution_Time) THEN 'out_of_range'
       WHEN v_Timestamp IS NULL THEN 'bad_timestamp'
       WHEN s_Result IS NULL OR s_Result NOT IN ('PASS', 'FAIL') THEN 'invalid_result'
  END AS Reject_Reason
FROM typed, bounds
