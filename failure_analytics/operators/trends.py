"""Failure-rate trends over calendar days and ISO weeks.

Daily and weekly tables aggregate the clean log into one row per period;
rolling means then run a trailing row window over those few rows only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from failure_analytics.functions.expressions import counts, pct, rolling_mean_of_hundredths
from failure_analytics.functions.stats import normal_two_sided_p
from failure_analytics.operators.rates import rate_by_batch


def iso_year(ts) -> F.Column:
    """ISO 8601 week-numbering year (2024-12-30 belongs to 2025)."""
    return F.extract(F.lit("YEAROFWEEK"), ts).cast("int")


def iso_week(ts) -> F.Column:
    """ISO 8601 week number, 1 to 53, weeks starting on Monday."""
    return F.weekofyear(ts).cast("int")


def daily_rate(clean: DataFrame, result: str = "Result") -> DataFrame:
    """Failure rate per calendar day that has clean rows (no gap filling)."""
    return (
        clean.groupBy(F.to_date("Timestamp").alias("Date"))
        .agg(*counts(result))
        .withColumn("Failure_Rate_Pct", pct())
        .orderBy("Date")
    )


def rolling_rate(daily: DataFrame, window: int = 7) -> DataFrame:
    """Trailing ``window``-row mean of the two-decimal daily percentages.

    Rows, not days: a gap between observed days does not shorten the window.
    """
    w = Window.orderBy("Date").rowsBetween(-(window - 1), 0)
    return daily.select(
        "Date", rolling_mean_of_hundredths("Failure_Rate_Pct", w).alias(f"Rolling_{window}d_Pct")
    ).orderBy("Date")


def daily_trend(daily: DataFrame, windows: tuple[int, ...] = (7, 14)) -> DataFrame:
    """Daily rates with their trailing rolling means side by side (one sort, one window pass)."""
    cols = [F.col(c) for c in ("Date", "Total", "Failures", "Failure_Rate_Pct")]
    for wsize in windows:
        w = Window.orderBy("Date").rowsBetween(-(wsize - 1), 0)
        cols.append(rolling_mean_of_hundredths("Failure_Rate_Pct", w).alias(f"Rolling_{wsize}d_Pct"))
    return daily.select(*cols).orderBy("Date")


def weekly_rate(clean: DataFrame, result: str = "Result") -> DataFrame:
    """Failure rate per ISO (Year, Week)."""
    return (
        clean.groupBy(iso_year("Timestamp").alias("Year"), iso_week("Timestamp").alias("Week"))
        .agg(*counts(result))
        .withColumn("Failure_Rate_Pct", pct())
        .orderBy("Year", "Week")
    )


def batch_comparison(clean: DataFrame) -> DataFrame:
    """Batch failure rates in Batch_ID string order (the same values as rate_by_batch)."""
    return rate_by_batch(clean)


def weekly_rate_by_test(clean: DataFrame, by_year: bool = False, result: str = "Result") -> DataFrame:
    """Failure rate per test type and ISO week.

    By default the ISO year is ignored, so equal week numbers of different
    years form one group; ``by_year=True`` keys on (Test_Name, Year, Week).
    """
    base = clean.where(F.col("Test_Name").isNotNull())
    if by_year:
        return (
            base.groupBy("Test_Name", iso_year("Timestamp").alias("Year"), iso_week("Timestamp").alias("Week"))
            .agg(*counts(result))
            .withColumn("Failure_Rate_Pct", pct())
            .orderBy("Test_Name", "Year", "Week")
        )
    return (
        base.groupBy("Test_Name", iso_week("Timestamp").alias("Week"))
        .agg(*counts(result))
        .withColumn("Failure_Rate_Pct", pct())
        .select("Week", "Total", "Failures", "Failure_Rate_Pct", "Test_Name")
        .orderBy("Test_Name", "Week")
    )


def error_code_weekly_counts(failures: DataFrame) -> DataFrame:
    """Failures per error code and ISO week, with the change from the week before.

    A week without failures counts as 0, so a code's first week is all change.
    """
    weekly = failures.groupBy("Error_Code", F.trunc("Timestamp", "week").alias("_monday")).agg(F.count("*").alias("Failures"))
    w = Window.partitionBy("Error_Code").orderBy("_monday")
    follows = F.date_sub("_monday", 7) == F.lag("_monday").over(w)
    before = F.when(follows, F.lag("Failures").over(w)).otherwise(0)
    return weekly.select(
        "Error_Code", iso_year("_monday").alias("Year"), iso_week("_monday").alias("Week"), "Failures",
        (F.col("Failures") - before).alias("Change"),
    ).orderBy("Error_Code", "Year", "Week")


def per_test_and_whole_log(counted: DataFrame, *period: str) -> DataFrame:
    """Counts per test and period as one series for each named test, and one of all rows.

    ``_test`` names the series; that of the whole log has ``_whole`` true and no name.
    """
    of_test = F.struct(F.lit(False).alias("_whole"), F.col("Test_Name").alias("_test"))
    whole = F.struct(F.lit(True).alias("_whole"), F.lit(None).cast("string").alias("_test"))
    series = F.when(F.col("Test_Name").isNull(), F.array(whole)).otherwise(F.array(of_test, whole))
    return (
        counted.select(*period, "Total", "Failures", F.inline(series))
        .groupBy("_whole", "_test", *period)
        .agg(F.sum("Total").alias("Total"), F.sum("Failures").alias("Failures"))
    )


def rising_failure_rates(clean: DataFrame, significance: float = 0.05) -> DataFrame:
    """Mann-Kendall trend test of the weekly failure rate, per test and for the whole log (NULL ``Test_Name``).

    ``Score`` is the number of pairs of weeks in which the later rate is higher,
    less those in which it is lower. Weeks without runs are skipped, and so are
    those of 1970, which are clock resets. The log is read once: the weekly
    counts of the tests add up to those of the whole log.
    """
    weekly = (
        clean.groupBy("Test_Name", iso_year("Timestamp").alias("Year"), iso_week("Timestamp").alias("Week"))
        .agg(*counts())
        .where(F.col("Year") != 1970)
    )
    rates = per_test_and_whole_log(weekly, "Year", "Week")
    ordered = F.transform(F.sort_array(F.collect_list(F.struct("Year", "Week", pct().alias("rate")))), lambda w: w["rate"])
    tests = rates.groupBy("_whole", "_test").agg(ordered.alias("_rates"))  # one value for each week
    add = lambda total, x: total + x

    def later(rate, at):
        after = F.slice("_rates", at + 2, F.size("_rates"))
        return F.aggregate(after, F.lit(0).cast("long"), lambda total, x: total + F.signum(x - rate).cast("long"))

    def tied(rate):
        t = F.size(F.filter("_rates", lambda x: x == rate)).cast("long")
        return t * (t - 1) * (2 * t + 5)

    zero, n, s = F.lit(0).cast("long"), F.col("Weeks"), F.col("Score")
    variance = (n * (n - 1) * (2 * n + 5) - F.col("_ties")) / F.lit(18.0)
    return (
        tests.select(
            F.col("_test").alias("Test_Name"),
            F.size("_rates").cast("long").alias("Weeks"),
            F.aggregate(F.transform("_rates", later), zero, add).alias("Score"),
            F.aggregate(F.transform(F.array_distinct("_rates"), tied), zero, add).alias("_ties"),
        )
        .withColumn("P_Value", F.when(s == 0, F.lit(1.0)).otherwise(normal_two_sided_p((s - F.signum(s)) / F.sqrt(variance))))
        .withColumn("Is_Rising", (s > 0) & (F.col("P_Value") < significance))
        .drop("_ties")
        .orderBy(F.asc_nulls_last("Test_Name"))
    )
