"""Failure-rate breakdowns by a key column or by bins of a reading.

Every result has the shape ``key, Total, Failures, Failure_Rate_Pct``. The
work is one grouped aggregation with map-side partial counts, so a hot key
(one batch or device holding a large share of rows) costs one partial row
per task rather than a skewed shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from failure_analytics.functions.expressions import counts, is_fail, pct
from failure_analytics.sources.logs import DEFAULT_BIN_EDGES

# Frequency bins of the general breakdown; bin i is (e[i], e[i+1]].
FREQUENCY_EDGES = [1.0, 1.5, 2.0, 2.5, 3.0, 3.5]

EdgeSpec = Sequence[float] | DataFrame | None


def _edges_row(clean: DataFrame, column: str, edges: EdgeSpec, bin_edges: DataFrame | None) -> DataFrame:
    """Exactly one row with an ``Edges`` array (NULL when no edges are known)."""
    if isinstance(edges, DataFrame):
        source = edges.select(F.col("Edges"))
    elif edges is not None:
        source = clean.sparkSession.range(1).select(F.array(*[F.lit(float(e)) for e in edges]).alias("Edges"))
    elif bin_edges is not None:
        source = bin_edges.where(F.col("Column_Name") == F.lit(column)).select("Edges")
    else:
        defaults = DEFAULT_BIN_EDGES[column]
        source = clean.sparkSession.range(1).select(F.array(*[F.lit(float(e)) for e in defaults]).alias("Edges"))
    # A global aggregate is one row whatever the input, so broadcasting it is safe.
    return source.agg(F.max("Edges").alias("Edges"))


def _decimals(edges: Column) -> Column:
    """Fewest decimals (0 to 6) that write every edge exactly."""

    def needed(e):
        out = F.lit(6)
        for d in range(5, -1, -1):
            scaled = e * F.lit(float(10 ** d))
            out = F.when(F.abs(scaled - F.rint(scaled)) < F.lit(1e-6), F.lit(d)).otherwise(out)
        return out

    return F.aggregate(edges, F.lit(0), lambda acc, e: F.greatest(acc, needed(e)))


def _bin_label(lo: Column, hi: Column, decimals: Column) -> Column:
    fmt = F.concat(F.lit("%."), decimals.cast("string"), F.lit("f"))
    return F.concat(F.lit("("), F.printf(fmt, lo), F.lit(", "), F.printf(fmt, hi), F.lit("]"))


def bin_spine(edges_row: DataFrame) -> DataFrame:
    """All bins of an edge list: ``Bin`` (1-based), ``Bin_Lo``, ``Bin_Hi``, ``Label``."""
    n = F.size("Edges")
    return (
        edges_row.select(
            "Edges",
            F.explode(F.when(n >= 2, F.sequence(F.lit(1), n - F.lit(1)))).alias("Bin"),
        )
        .select(
            "Bin",
            F.element_at("Edges", F.col("Bin")).alias("Bin_Lo"),
            F.element_at("Edges", F.col("Bin") + F.lit(1)).alias("Bin_Hi"),
            _decimals(F.col("Edges")).alias("_d"),
        )
        .withColumn("Label", _bin_label(F.col("Bin_Lo"), F.col("Bin_Hi"), F.col("_d")))
        .drop("_d")
    )


def with_bin_label(clean: DataFrame, column: str, bin_edges: DataFrame | None = None) -> DataFrame:
    """Append ``<column>_bin``, the label of the bin ``(lo, hi]`` that holds the reading; NULL outside all bins."""
    edges, size = F.col("Edges"), F.size("Edges")
    between = F.slice(edges, F.lit(1), F.greatest(size - F.lit(1), F.lit(0)))
    labels = F.transform(between, lambda lo, i: _bin_label(lo, F.get(edges, i + F.lit(1)), F.col("_decimals")))
    row = _edges_row(clean, column, None, bin_edges).select("Edges", _decimals(edges).alias("_decimals"))
    row = row.select(edges.alias("_edges"), labels.alias("_labels"))
    below = F.size(F.filter("_edges", lambda e: e < F.col(column)))
    return (
        clean.crossJoin(F.broadcast(row))
        .withColumn(f"{column}_bin", F.get("_labels", below - F.lit(1)))
        .drop("_edges", "_labels")
    )


def bin_counts(clean: DataFrame, column: str, edges_row: DataFrame, result: str = "Result") -> DataFrame:
    """Runs and failures per ``Bin``; those outside all bins have a number that no bin has."""
    return (
        clean.select(F.col(column).alias("_v"), is_fail(result).alias("_fail"))
        .crossJoin(F.broadcast(edges_row))
        .select(F.coalesce(F.size(F.filter("Edges", lambda e: e < F.col("_v"))), F.lit(0)).alias("Bin"), "_fail")
        .groupBy("Bin")
        .agg(F.count(F.lit(1)).alias("Total"), F.count_if("_fail").alias("Failures"))
    )


def binned_rates(clean: DataFrame, column: str, edges_row: DataFrame, result: str = "Result") -> DataFrame:
    """Failure rates per bin ``(lo, hi]`` of ``column``, every bin listed in order.

    A value at the lowest edge or outside all edges falls in no bin. The bin
    of a value is the number of edges strictly below it, found with one array
    scan per row against the broadcast one-row edge list; values are compared
    with the edges as given, so decimal edges such as 0.8 hold exactly the
    readings written 0.8. Empty bins have zero counts and a NULL rate.
    """
    return _rates_of_bins(bin_counts(clean, column, edges_row, result), column, edges_row)


def _rates_of_bins(binned: DataFrame, column: str, edges_row: DataFrame) -> DataFrame:
    label = f"{column}_bin"
    return (
        bin_spine(edges_row)
        .join(binned, "Bin", "left")
        .select(
            F.col("Label").alias(label),
            "Bin_Lo",
            "Bin_Hi",
            F.coalesce(F.col("Total"), F.lit(0)).cast("long").alias("Total"),
            F.coalesce(F.col("Failures"), F.lit(0)).cast("long").alias("Failures"),
            pct().alias("Failure_Rate_Pct"),
            "Bin",
        )
        .orderBy("Bin")
        .drop("Bin")
    )


def keyed_rates(clean: DataFrame, column: str, result: str = "Result") -> DataFrame:
    """Failure rates per non-NULL value of ``column``, in key order."""
    return (
        clean.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(*counts(result))
        .withColumn("Failure_Rate_Pct", pct())
        .orderBy(column)
    )


def failure_rate_by(
    clean: DataFrame,
    column: str,
    edges: EdgeSpec = None,
    bin_edges: DataFrame | None = None,
    result: str = "Result",
) -> DataFrame:
    """Failure rate by ``column``: by its values, or by bins when edges are given.

    ``edges`` may be a list of ascending edges or a DataFrame with one
    ``Edges`` array; ``bin_edges`` is a rule table keyed by ``Column_Name``.
    With neither, the column's values are the keys.
    """
    if edges is None and bin_edges is None:
        return keyed_rates(clean, column, result)
    return binned_rates(clean, column, _edges_row(clean, column, edges, bin_edges), result)


def rate_by_frequency(clean: DataFrame) -> DataFrame:
    """Failure rate by the five frequency bins of 0.5 width from 1.0 to 3.5."""
    return failure_rate_by(clean, "Frequency", edges=FREQUENCY_EDGES)


def rate_by_temperature(clean: DataFrame, bin_edges: DataFrame | None = None) -> DataFrame:
    """Failure rate by temperature bin (ten 10 °C bins from 20 to 120 by default)."""
    return binned_rates(clean, "Temperature", _edges_row(clean, "Temperature", None, bin_edges))


def overall_of_counts(counted: DataFrame) -> DataFrame:
    """One row, ``Overall_Failure_Rate_Pct``, from counts that cover every run; unrounded, 0 when empty."""
    rate = pct(F.sum("Failures"), F.sum("Total"), digits=None)
    return counted.agg(F.coalesce(rate, F.lit(0.0)).alias("Overall_Failure_Rate_Pct"))


def temperature_and_overall_rates(clean: DataFrame, bin_edges: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """:func:`rate_by_temperature` and the overall rate, both from one count of the log."""
    edges_row = _edges_row(clean, "Temperature", None, bin_edges)
    counted = bin_counts(clean, "Temperature", edges_row)
    return _rates_of_bins(counted, "Temperature", edges_row), overall_of_counts(counted)


def batch_and_overall_rates(clean: DataFrame) -> tuple[DataFrame, DataFrame]:
    """:func:`rate_by_batch` and the overall rate, both from one count of the log.

    Runs without a batch count towards the overall rate. They are dropped from
    the batches by a count taken after the shuffle, since a filter on the key
    would go into the scan and make it a second one.
    """
    counted = clean.groupBy("Batch_ID").agg(*counts())
    batches = (
        counted.groupBy("Batch_ID")
        .agg(F.sum("Total").alias("Total"), F.sum("Failures").alias("Failures"), F.count("Batch_ID").alias("_named"))
        .where(F.col("_named") > 0)
    )
    return batches.select("Batch_ID", "Total", "Failures", pct().alias("Failure_Rate_Pct")).orderBy("Batch_ID"), overall_of_counts(counted)


def rate_by_voltage(clean: DataFrame, bin_edges: DataFrame | None = None) -> DataFrame:
    """Failure rate by voltage bin (eight 0.1 V bins from 0.7 to 1.5 by default)."""
    return binned_rates(clean, "Voltage", _edges_row(clean, "Voltage", None, bin_edges))


def rate_by_duration(clean: DataFrame, bin_edges: DataFrame | None = None) -> DataFrame:
    """Failure rate by execution-time bin (seven bins of 50 from 0 to 350 by default)."""
    return binned_rates(clean, "Execution_Time", _edges_row(clean, "Execution_Time", None, bin_edges))


def rate_by_batch(clean: DataFrame) -> DataFrame:
    """Failure rate per production batch, in Batch_ID string order."""
    return keyed_rates(clean, "Batch_ID")


def rate_by_test(clean: DataFrame) -> DataFrame:
    """Failure rate per test type, in Test_Name order."""
    return keyed_rates(clean, "Test_Name")
