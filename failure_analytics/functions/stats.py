"""Statistics expressions: standard scores, p-values and binomial tails."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from failure_analytics.functions.expressions import rnd


def student_t_two_sided_p(r: Column, n: Column) -> Column:
    """Two-sided p-value of a Pearson correlation ``r`` over ``n`` pairs.

    With ``df = n - 2`` and ``t = r * sqrt(df / (1 - r^2))`` the p-value is the
    regularised incomplete beta function I(df / (df + t^2); df / 2, 1 / 2),
    which equals I(1 - r^2; df / 2, 1 / 2). It is evaluated on the executors by
    the Apache Commons Math implementation that ships with Spark. NULL when
    ``r`` is NULL or fewer than three pairs exist.
    """
    x = F.greatest(F.lit(0.0), F.lit(1.0) - r * r)
    a = (n - F.lit(2)).cast("double") / F.lit(2.0)
    beta = F.call_function(
        "try_reflect",
        F.lit("org.apache.commons.math3.special.Beta"),
        F.lit("regularizedBeta"),
        x,
        a,
        F.lit(0.5),
    ).cast("double")
    return F.when(r.isNotNull() & (n > F.lit(2)), F.when(x <= F.lit(0.0), F.lit(0.0)).otherwise(beta))


def normal_two_sided_p(z: Column) -> Column:
    """Chance that a standard normal value lies at least as far from 0 as ``z``."""
    tail = F.call_function(
        "try_reflect", F.lit("org.apache.commons.math3.special.Erf"), F.lit("erfc"), F.abs(z) / F.sqrt(F.lit(2.0))
    )
    return tail.cast("double")


def binomial_upper_tail(k: Column, n: Column, p: Column) -> Column:
    """Probability of at least ``k`` successes in ``n`` trials that each succeed with probability ``p``.

    This equals the regularised incomplete beta function I(p; k, n - k + 1).
    """
    beta = F.call_function(
        "reflect",
        F.lit("org.apache.commons.math3.special.Beta"),
        F.lit("regularizedBeta"),
        p.cast("double"),
        k.cast("double"),
        (n - k + F.lit(1)).cast("double"),
    )
    return F.when(k <= F.lit(0), F.lit(1.0)).otherwise(beta.cast("double"))


def zscore_columns(
    df: DataFrame,
    value: str,
    threshold: float,
    z_name: str = "Z_Score",
    flag_name: str = "Is_Anomaly",
    z_digits: int = 3,
    by: Sequence[str] = (),
) -> DataFrame:
    """Append the standard score of ``value`` across all rows and a two-sided flag.

    The score is ``(value - mean) / sample std`` over the rows of ``df``, each
    row counted once. The one-row moments are broadcast to every row, so no
    window puts all groups into one partition. The score is NULL, and the flag
    false, with fewer than two rows or when every value is equal (detected
    exactly with min == max rather than from a floating-point std). The flag
    compares the unrounded score strictly with ``threshold``.

    With ``by``, each row is scored against the rows of its own group; the
    moments are one row per group, joined back on the group key.
    """
    moments = (df.groupBy(*by) if by else df).agg(
        F.avg(value).alias("_mean"),
        F.stddev_samp(value).alias("_sd"),
        F.min(value).alias("_lo"),
        F.max(value).alias("_hi"),
        F.count(value).alias("_n"),
    )
    z = F.when(
        (F.col("_n") >= 2) & (F.col("_lo") < F.col("_hi")),
        (F.col(value) - F.col("_mean")) / F.col("_sd"),
    )
    framed = df.join(moments, list(by)) if by else df.crossJoin(F.broadcast(moments))
    return (
        framed.withColumn("_z", z)
        .withColumn(z_name, rnd(F.col("_z"), z_digits))
        .withColumn(flag_name, F.coalesce(F.abs(F.col("_z")) > F.lit(float(threshold)), F.lit(False)))
        .drop("_mean", "_sd", "_lo", "_hi", "_n", "_z")
    )
