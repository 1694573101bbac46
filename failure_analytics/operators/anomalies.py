"""Anomaly detection: z-scores of group failure rates and daily failure spikes.

Group rates come from one partial-aggregated ``groupBy``; the mean and
sample standard deviation over the groups are a one-row aggregate that is
broadcast back, so even millions of devices never meet in one partition.
Daily spike detection runs a trailing window over one row per calendar day,
which is bounded by the calendar, not by the data volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from failure_analytics.functions.expressions import counts, is_fail, rnd
from failure_analytics.functions.stats import zscore_columns


def group_rates(clean: DataFrame, key: str, result: str = "Result") -> DataFrame:
    """``key, Total, Failures, Failure_Rate`` per non-NULL key, rate unrounded."""
    return (
        clean.where(F.col(key).isNotNull())
        .groupBy(key)
        # In this order, the moments and the scores share one scan and shuffle.
        .agg(*reversed(counts(result)))
        .select(key, "Total", "Failures", F.try_divide(F.col("Failures"), F.col("Total")).alias("Failure_Rate"))
    )


def zscore(rates: DataFrame, threshold: float = 2.5, value: str = "Failure_Rate", flag: str = "Is_Anomaly") -> DataFrame:
    """Standard score of ``value`` over all rows with a two-sided ``|z| > threshold`` flag."""
    return zscore_columns(rates, value, threshold, "Z_Score", flag)


def test_zscores(clean: DataFrame, threshold: float = 2.5) -> DataFrame:
    """Failure-rate z-scores of the test types."""
    return zscore(group_rates(clean, "Test_Name"), threshold).orderBy("Test_Name")


def batch_zscores(clean: DataFrame, threshold: float = 2.5) -> DataFrame:
    """Failure rate and z-score of every batch, flagging rates far from the others."""
    return zscore(group_rates(clean, "Batch_ID"), threshold).orderBy("Batch_ID")


def batch_test_zscores(clean: DataFrame, threshold: float = 2.5) -> DataFrame:
    """Failure rate of every (Test_Name, Batch_ID) and its z-score among the batches of that test.

    Localises an anomalous batch to the tests it fails: each batch's rate on
    a test is compared with the same test's rates in the other batches. The
    pair counts combine map-side, and the moments are one row per test.
    """
    keyed = clean.where(F.col("Batch_ID").isNotNull() & F.col("Test_Name").isNotNull())
    rates = (
        keyed.groupBy("Test_Name", "Batch_ID")
        .agg(*reversed(counts()))
        .select(
            "Test_Name", "Batch_ID", "Total", "Failures", F.try_divide(F.col("Failures"), F.col("Total")).alias("Failure_Rate")
        )
    )
    return zscore_columns(rates, "Failure_Rate", threshold, "Z_Score", "Is_Anomaly", by=["Test_Name"]).orderBy(
        "Test_Name", "Batch_ID"
    )


def anomalous_batches(batch_scores: DataFrame) -> DataFrame:
    """Flagged batches of :func:`batch_zscores` with their rate in percent, by Batch_ID."""
    return (
        batch_scores.where(F.col("Is_Anomaly"))
        .withColumn("Failure_Rate_Pct", rnd(F.col("Failure_Rate") * F.lit(100.0), 2))
        .orderBy("Batch_ID")
    )


def device_rates(clean: DataFrame, min_tests: int = 3) -> DataFrame:
    """Per-device counts and rate for devices with at least ``min_tests`` clean rows."""
    return group_rates(clean, "Device_ID").where(F.col("Total") >= F.lit(min_tests))


def device_zscores(clean: DataFrame, threshold: float = 3.0, min_tests: int = 3) -> DataFrame:
    """Failure rate and z-score of every device tested at least ``min_tests`` times."""
    return zscore(device_rates(clean, min_tests), threshold, flag="Is_Outlier")


def outlier_devices(device_scores: DataFrame) -> DataFrame:
    """Flagged devices of :func:`device_zscores`, worst rate first, then Device_ID."""
    return device_scores.where(F.col("Is_Outlier")).orderBy(F.desc("Failure_Rate"), F.asc("Device_ID"))


def top_outlier_devices(outliers: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` outlier devices with their ``Rank``."""
    order = [F.desc("Failure_Rate"), F.asc("Device_ID")]
    top = outliers.orderBy(*order).limit(n)
    return (
        top.withColumn("Rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
        .select("Rank", "Device_ID", "Total", "Failures", "Failure_Rate", "Z_Score", "Is_Outlier")
        .orderBy("Rank")
    )


def daily_failure_counts(clean: DataFrame, result: str = "Result") -> DataFrame:
    """Failures per calendar day from the first to the last failure day, gaps as 0.

    Each failure day also yields the days up to the next one, so the log is
    read once and the window runs over one row per failure day.
    """
    daily = (
        clean.where(is_fail(result))
        .groupBy(F.to_date("Timestamp").alias("Date"))
        .agg(F.count(F.lit(1)).alias("Daily_Failures"))
    )
    until = F.coalesce(F.date_sub(F.lead("Date").over(Window.orderBy("Date")), 1), F.col("Date"))
    days = daily.where(F.col("Date").isNotNull()).withColumn("_until", until)
    return (
        days.select("Daily_Failures", F.posexplode(F.sequence("Date", "_until", F.expr("INTERVAL 1 DAY"))).alias("_gap", "Date"))
        .select("Date", F.when(F.col("_gap") == 0, F.col("Daily_Failures")).otherwise(0).cast("long").alias("Daily_Failures"))
        .orderBy("Date")
    )


def category_daily_counts(classified: DataFrame) -> DataFrame:
    """Failures per calendar day and ``Failure_Category``, on the days a category fails.

    Splits the daily failure count by failure mode, so a spike day can be
    traced to the category that drives it. One grouped count, combined
    map-side; no day-by-category grid is built.
    """
    return (
        classified.groupBy(F.to_date("Timestamp").alias("Date"), "Failure_Category")
        .agg(F.count(F.lit(1)).alias("Daily_Failures"))
        .orderBy("Date", "Failure_Category")
    )


def spike_bands(daily_counts: DataFrame, window_days: int = 7, sigma: float = 2.5) -> DataFrame:
    """Trailing mean, upper band ``mean + sigma * sample std`` and spike flag per day.

    The window holds the day and the ``window_days - 1`` days before it (fewer
    at the start); a single day has std 0. Because the window includes the
    day under test, a value can exceed the band only when
    ``(n - 1) / sqrt(n) > sigma``; with the default 7 days and 2.5 sigma the
    flag can never be true, so use at least 9 days to detect spikes.
    """
    w = Window.orderBy("Date").rowsBetween(-(window_days - 1), 0)
    total = F.sum("Daily_Failures").over(w).cast("decimal(20,0)")
    n = F.count("Daily_Failures").over(w).cast("decimal(10,0)")
    return (
        daily_counts.select(
            "Date",
            "Daily_Failures",
            F.avg("Daily_Failures").over(w).alias("_mean"),
            F.coalesce(F.stddev_samp("Daily_Failures").over(w), F.lit(0.0)).alias("_sd"),
            F.bround(total / n, 1).cast("double").alias("Moving_Avg"),
        )
        .withColumn("_upper", F.col("_mean") + F.lit(float(sigma)) * F.col("_sd"))
        .select(
            "Date",
            "Daily_Failures",
            "Moving_Avg",
            F.when(F.col("_sd") == F.lit(0.0), F.col("Moving_Avg")).otherwise(rnd(F.col("_upper"), 1)).alias("Upper_Bound"),
            (F.col("Daily_Failures") > F.col("_upper")).alias("Is_Spike"),
        )
        .orderBy("Date")
    )


def spike_days(daily_counts: DataFrame, window_days: int = 14, sigma: float = 2.5) -> DataFrame:
    """Days whose failure count exceeds the trailing band, in date order."""
    return (
        spike_bands(daily_counts, window_days, sigma)
        .where(F.col("Is_Spike"))
        .select("Date", "Daily_Failures", "Moving_Avg", "Upper_Bound")
        .orderBy("Date")
    )
