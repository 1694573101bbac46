"""Failure analytics for pass/fail test logs on Apache Spark.

Clean and audit raw tester logs, classify failures by error code, break
failure rates down by batch, test and operating condition, correlate
readings with failure, flag anomalous batches, devices and days, track daily
and weekly trends, and produce the tables behind dashboards and reports.

Subpackages:

- ``sources``: raw-log and rule-table scans, table sinks.
- ``functions``: shared column expressions (parsing, rounding, statistics).
- ``operators``: lazy DataFrame -> DataFrame analysis operators.
- ``plans``: batch jobs that write result tables, and per-query entry points.
- ``streaming``: Structured Streaming versions of cleaning and the running aggregates.
"""

__version__ = "0.1.0"
