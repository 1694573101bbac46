"""Tables behind the dashboard charts: heatmap, per-device rates, box statistics, mean lines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from failure_analytics.functions.expressions import counts, mean_of_hundredths, pct

QUARTILES = (0.25, 0.5, 0.75)


def failure_heatmap(clean: DataFrame) -> DataFrame:
    """Unrounded failure percentage per (Test_Name, Batch_ID) pair that occurs."""
    return (
        clean.where(F.col("Test_Name").isNotNull() & F.col("Batch_ID").isNotNull())
        .groupBy("Test_Name", "Batch_ID")
        .agg(*counts())
        .select("Test_Name", "Batch_ID", pct(digits=None).alias("Failure_Rate_Pct"))
        .orderBy("Test_Name", "Batch_ID")
    )


def failure_heatmap_wide(heatmap: DataFrame, batches: Sequence[str] | None = None) -> DataFrame:
    """The heatmap as a matrix: one row per test, one column per batch, absent cells NULL.

    Pass ``batches`` to fix the columns; otherwise Spark first collects the
    distinct batch IDs (at most ``spark.sql.pivotMaxValues`` of them).
    """
    grouped = heatmap.groupBy("Test_Name")
    pivoted = grouped.pivot("Batch_ID", list(batches)) if batches is not None else grouped.pivot("Batch_ID")
    return pivoted.agg(F.first("Failure_Rate_Pct")).orderBy("Test_Name")


def device_test_rates(clean: DataFrame) -> DataFrame:
    """Counts and unrounded failure percentage per (Device_ID, Test_Name)."""
    return (
        clean.where(F.col("Device_ID").isNotNull() & F.col("Test_Name").isNotNull())
        .groupBy("Device_ID", "Test_Name")
        .agg(*counts())
        .withColumn("Failure_Rate_Pct", pct(digits=None))
    )


def _box_from_quartiles(values: DataFrame, quartiles: DataFrame, by: str, value: str, weight: str | None = None) -> DataFrame:
    """Whiskers and outlier counts from per-group quartiles.

    Whisker_Lo is the smallest value at or above Q1 - 1.5 IQR and Whisker_Hi
    the largest at or below Q3 + 1.5 IQR, never inside the box; values beyond
    those fences are outliers. The per-group quartile rows are joined back by
    group key (one row per group, so the planner can broadcast them when few).
    With ``weight``, each row of ``values`` stands for that many equal values.
    """
    q = quartiles.withColumn("_iqr", F.col("Q3") - F.col("Q1")).select(
        by, "N", "Q1", "Median", "Q3",
        (F.col("Q1") - F.lit(1.5) * F.col("_iqr")).alias("_lo_fence"),
        (F.col("Q3") + F.lit(1.5) * F.col("_iqr")).alias("_hi_fence"),
    )
    x = F.col(value)
    tails = (
        values.select(by, value, *([weight] if weight else []))
        .join(q.select(by, "_lo_fence", "_hi_fence"), by)
        .groupBy(by)
        .agg(
            F.min(F.when(x >= F.col("_lo_fence"), x)).alias("_wlo"),
            F.max(F.when(x <= F.col("_hi_fence"), x)).alias("_whi"),
            _weighted_count((x < F.col("_lo_fence")) | (x > F.col("_hi_fence")), weight).alias("Outliers"),
        )
    )
    return (
        q.join(tails, by)
        .select(
            by,
            F.col("N").cast("long").alias("N"),
            "Q1",
            "Median",
            "Q3",
            F.least(F.col("_wlo"), F.col("Q1")).alias("Whisker_Lo"),
            F.greatest(F.col("_whi"), F.col("Q3")).alias("Whisker_Hi"),
            F.col("Outliers").cast("long").alias("Outliers"),
        )
        .orderBy(by)
    )


def _weighted_count(condition: Column, weight: str | None) -> Column:
    """Rows meeting ``condition``, each counted ``weight`` times when given."""
    if weight is None:
        return F.count_if(condition)
    return F.coalesce(F.sum(F.when(condition, F.col(weight))), F.lit(0))


def _quartile_columns(qs: Column) -> list[Column]:
    return [qs[0].alias("Q1"), qs[1].alias("Median"), qs[2].alias("Q3")]


def rate_distribution(rates: DataFrame, by: str = "Test_Name", value: str = "Failure_Rate_Pct") -> DataFrame:
    """Box-plot statistics of ``value`` per group with exact, linearly interpolated quartiles.

    The p-quantile lies at zero-based position p * (N - 1) of the sorted
    values. The values are first counted per (group, value): per-device
    failure percentages take few distinct values, so this pre-aggregation
    (combined map-side before its shuffle) leaves a small table, and the
    frequency-weighted percentile and the whisker pass both read only it.
    """
    freq = rates.groupBy(by, value).agg(F.count(F.lit(1)).alias("_n"))
    present = F.when(F.col(value).isNotNull(), F.col("_n"))
    quartiles = freq.groupBy(by).agg(
        F.coalesce(F.sum(present), F.lit(0)).alias("N"),
        F.percentile(F.col(value), F.array(*[F.lit(p) for p in QUARTILES]), F.col("_n")).alias("_qs"),
    )
    quartiles = quartiles.select(by, "N", *_quartile_columns(F.col("_qs")))
    return _box_from_quartiles(freq, quartiles, by, value, weight="_n")


def approx_rate_distribution(
    rates: DataFrame, by: str = "Test_Name", value: str = "Failure_Rate_Pct", accuracy: int = 10000
) -> DataFrame:
    """As :func:`rate_distribution` with sketch-based quartiles in bounded memory.

    Each quartile is one of the values, with a rank error of at most N /
    ``accuracy``; whiskers and outliers follow exactly from those quartiles.
    """
    quartiles = rates.groupBy(by).agg(
        F.count(value).alias("N"),
        F.percentile_approx(F.col(value), [float(p) for p in QUARTILES], accuracy).alias("_qs"),
    )
    quartiles = quartiles.select(by, "N", *_quartile_columns(F.col("_qs")))
    return _box_from_quartiles(rates, quartiles, by, value)


def rate_vs_group_mean(rates: DataFrame, key: str = "Batch_ID", factor: float = 2.0) -> DataFrame:
    """Rounded group rates against their unweighted mean; highlight rates above ``factor`` times it."""
    mean = rates.agg(mean_of_hundredths("Failure_Rate_Pct").alias("Group_Mean_Pct"))
    return (
        rates.crossJoin(F.broadcast(mean))
        .select(
            key,
            "Failure_Rate_Pct",
            "Group_Mean_Pct",
            F.coalesce(
                F.col("Failure_Rate_Pct") > F.lit(float(factor)) * F.col("Group_Mean_Pct"), F.lit(False)
            ).alias("Is_Highlighted"),
        )
        .orderBy(key)
    )


def temperature_rate_vs_mean(temperature_rates: DataFrame) -> DataFrame:
    """Temperature-bin rates with the unweighted mean of the non-empty bins' rates."""
    mean = temperature_rates.agg(mean_of_hundredths("Failure_Rate_Pct").alias("Group_Mean_Pct"))
    return (
        temperature_rates.withColumn("_order", F.col("Bin_Lo"))
        .crossJoin(F.broadcast(mean))
        .select("Temperature_bin", "Failure_Rate_Pct", "Group_Mean_Pct", "_order")
        .orderBy("_order")
        .drop("_order")
    )
