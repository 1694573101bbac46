-- Rows whose four readings are all present after numeric coercion.
-- uses: coerce_numeric
SELECT * FROM coerce_numeric
WHERE Voltage IS NOT NULL AND Temperature IS NOT NULL AND Frequency IS NOT NULL
  AND Execution_Time IS NOT NULL
