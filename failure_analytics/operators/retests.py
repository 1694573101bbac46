"""Outcomes of repeated test runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from failure_analytics.functions.expressions import is_fail, pct


def retest_outcomes(clean: DataFrame) -> DataFrame:
    """Per test, how many failed runs were run again on the same device, and how many then passed.

    Rows of one device and test with equal timestamps are one run, which fails
    if any of them fails. The next run is sought within the month first. Each
    month is then reduced to its counts and its first and last run, so the log
    is read once and no device's full history is sorted in one task.
    """
    keys = ["Device_ID", "Test_Name"]
    runs = (
        clean.where(F.col("Device_ID").isNotNull() & F.col("Test_Name").isNotNull())
        .groupBy(*keys, "Timestamp")
        .agg(F.max(is_fail()).alias("_failed"))
        .withColumn("_month", F.trunc("Timestamp", "month"))
    )
    failed, after = F.col("_failed"), F.col("_next")
    months = (
        runs.withColumn("_next", F.lead("_failed").over(Window.partitionBy(*keys, "_month").orderBy("Timestamp")))
        .groupBy(*keys, "_month")
        .agg(
            F.count_if(failed).alias("_n_failed"),
            F.count_if(failed & after.isNotNull()).alias("_n_retested"),
            F.count_if(failed & ~after).alias("_n_recovered"),
            F.min_by("_failed", "Timestamp").alias("_first"),
            F.max_by("_failed", "Timestamp").alias("_last"),
        )
        .withColumn("_later", F.lead("_first").over(Window.partitionBy(*keys).orderBy("_month")))
    )
    last, later = F.col("_last"), F.col("_later")
    return (
        months.groupBy("Test_Name")
        .agg(
            F.sum("_n_failed").alias("Failed_Runs"),
            (F.sum("_n_retested") + F.count_if(last & later.isNotNull())).alias("Retested"),
            (F.sum("_n_recovered") + F.count_if(last & ~later)).alias("Recovered"),
        )
        .withColumn("Recovery_Rate_Pct", pct("Recovered", "Retested"))
        .orderBy("Test_Name")
    )
