"""Tables of the engineering summary report: headline figures and rule-based findings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from failure_analytics.functions.expressions import is_fail
from failure_analytics.operators.correlation import FEATURES

SUMMARY_COLUMNS = (
    "Total_Records", "Unique_Devices", "Total_Failures", "Overall_Failure_Rate_Pct",
    "First_Date", "Last_Date", "Unique_Tests", "Unique_Batches",
)


def _summary(clean: DataFrame, distinct) -> DataFrame:
    total = F.count(F.lit(1))
    failures = F.count_if(is_fail())
    return clean.agg(
        total.alias("Total_Records"),
        distinct("Device_ID").alias("Unique_Devices"),
        failures.alias("Total_Failures"),
        F.coalesce(F.try_divide(failures, total) * F.lit(100.0), F.lit(0.0)).alias("Overall_Failure_Rate_Pct"),
        F.to_date(F.min("Timestamp")).alias("First_Date"),
        F.to_date(F.max("Timestamp")).alias("Last_Date"),
        distinct("Test_Name").alias("Unique_Tests"),
        distinct("Batch_ID").alias("Unique_Batches"),
    ).select(*[F.col(c).cast("long") if c.startswith(("Total", "Unique")) else F.col(c) for c in SUMMARY_COLUMNS])


def executive_summary(clean: DataFrame) -> DataFrame:
    """One row of headline figures with exact distinct counts of devices, tests and batches."""
    return _summary(clean, F.count_distinct)


def approx_executive_summary(clean: DataFrame, rsd: float = 0.01) -> DataFrame:
    """As :func:`executive_summary` with HyperLogLog++ distinct counts (relative error ``rsd``)."""
    return _summary(clean, lambda c: F.approx_count_distinct(c, rsd))


def overall_rate(clean: DataFrame) -> DataFrame:
    """One row, ``Overall_Failure_Rate_Pct`` over all clean rows, unrounded (0 when empty)."""
    total = F.count(F.lit(1))
    return clean.agg(
        F.coalesce(F.try_divide(F.count_if(is_fail()), total) * F.lit(100.0), F.lit(0.0)).alias("Overall_Failure_Rate_Pct")
    )


def worst_test(test_rates: DataFrame) -> DataFrame:
    """The test with the highest rounded rate; ties go to the first Test_Name."""
    return test_rates.orderBy(F.desc("Failure_Rate_Pct"), F.asc("Test_Name")).limit(1)


def temperature_correlation(significance: DataFrame) -> DataFrame:
    """The Temperature row of the correlation table, if present."""
    return significance.where(F.col("Feature") == F.lit("Temperature"))


def elevated_temperature_ranges(temperature_rates: DataFrame, overall: DataFrame, factor: float = 1.5) -> DataFrame:
    """Temperature bins whose rounded rate exceeds ``factor`` times the overall rate."""
    limit = F.lit(float(factor)) * F.col("Overall_Failure_Rate_Pct")
    return (
        temperature_rates.crossJoin(F.broadcast(overall))
        .where(F.col("Failure_Rate_Pct") > limit)
        .drop("Overall_Failure_Rate_Pct")
        .orderBy("Bin_Lo")
    )


def flagged_batches(batch_rates: DataFrame, overall: DataFrame, factor: float = 2.0) -> DataFrame:
    """Batch comparison with ``Is_Elevated`` for rates above ``factor`` times the overall rate."""
    limit = F.lit(float(factor)) * F.col("Overall_Failure_Rate_Pct")
    return (
        batch_rates.crossJoin(F.broadcast(overall))
        .withColumn("Is_Elevated", F.coalesce(F.col("Failure_Rate_Pct") > limit, F.lit(False)))
        .drop("Overall_Failure_Rate_Pct")
        .orderBy("Batch_ID")
    )


def _joined(values, order) -> F.Column:
    """Aggregate: the non-NULL ``values`` joined by ', ' in ascending ``order``."""
    pairs = F.sort_array(F.collect_list(F.when(values.isNotNull(), F.struct(order.alias("k"), values.alias("v")))))
    return F.array_join(F.transform(pairs, lambda p: p["v"]), ", ")


def _finding(df: DataFrame, no: int, rule: str, triggered, subject) -> DataFrame:
    return df.agg(triggered.alias("_t"), subject.alias("_s")).select(
        F.lit(no).cast("int").alias("Finding_No"),
        F.lit(rule).alias("Rule"),
        F.col("_t").alias("Triggered"),
        F.when(F.col("_t"), F.col("_s")).alias("Subject"),
    )


def key_findings(
    worst: DataFrame,
    temperature_rates: DataFrame,
    overall: DataFrame,
    anomalies: DataFrame,
    correlations: DataFrame,
    hot_factor: float = 2.0,
) -> DataFrame:
    """Four rule outcomes: worst test, hot temperature bins, anomalous batches, strong readings.

    Each finding is a one-row aggregate over an already small result table;
    ``Subject`` lists what triggered the rule and is NULL otherwise.
    """
    hot = F.col("Failure_Rate_Pct") > F.lit(float(hot_factor)) * F.col("Overall_Failure_Rate_Pct")
    temps = temperature_rates.crossJoin(F.broadcast(overall))
    feature_order = F.array_position(F.array(*[F.lit(f) for f in FEATURES]), F.col("Feature"))
    strong = F.col("Strength") == F.lit("Strong")
    parts = [
        _finding(worst, 1, "highest_failure_test", F.count(F.lit(1)) > 0, F.first("Test_Name")),
        _finding(temps, 2, "high_temperature", F.count_if(hot) > 0,
                 _joined(F.when(hot, F.col("Temperature_bin")), F.col("Bin_Lo"))),
        _finding(anomalies, 3, "anomalous_batches", F.count(F.lit(1)) > 0,
                 _joined(F.col("Batch_ID"), F.col("Batch_ID"))),
        _finding(correlations, 4, "strong_correlation", F.count_if(strong) > 0,
                 _joined(F.when(strong, F.col("Feature")), feature_order)),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.orderBy("Finding_No")
