"""Point-biserial correlation of each reading with failure, and its significance.

Point-biserial r is Pearson's r between a reading and the 0/1 failure
outcome. All features are measured in one aggregation pass (covariance and
standard deviations are mergeable moments), which yields one row per feature.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from failure_analytics.functions.expressions import is_fail, rnd
from failure_analytics.functions.stats import student_t_two_sided_p

FEATURES = ("Temperature", "Voltage", "Frequency", "Execution_Time")
STRONG = 0.3
MODERATE = 0.1


def _moments(clean: DataFrame, features: Sequence[str], result: str, min_rows: int) -> DataFrame:
    """One row per feature: ``Feature``, ``_order``, ``N`` and unrounded ``_r``."""
    y = is_fail(result).cast("double")
    structs = []
    for i, f in enumerate(features):
        x = F.col(f).cast("double")
        yx = F.when(x.isNotNull(), y)
        constant = (F.min(x) == F.max(x)) | (F.min(yx) == F.max(yx))
        r = F.when(~constant, F.try_divide(F.covar_samp(x, yx), F.stddev_samp(x) * F.stddev_samp(yx)))
        structs.append(
            F.struct(
                F.lit(f).alias("Feature"),
                F.lit(i).alias("_order"),
                F.count(x).alias("N"),
                F.when(r.isNotNull(), F.least(F.lit(1.0), F.greatest(F.lit(-1.0), r))).alias("_r"),
            )
        )
    return (
        clean.agg(F.array(*structs).alias("_m"))
        .select(F.inline("_m"))
        .where(F.col("N") >= F.lit(min_rows))
    )


def _strength(r):
    a = F.abs(r)
    return F.when(a > F.lit(STRONG), "Strong").when(a > F.lit(MODERATE), "Moderate").otherwise("Weak")


def feature_correlations(
    clean: DataFrame, features: Sequence[str] = FEATURES, result: str = "Result", min_rows: int = 10
) -> DataFrame:
    """``Feature``, ``Correlation`` (4 decimals) and ``Strength`` per reading, in feature order.

    Features with fewer than ``min_rows`` values are left out; a constant
    feature or outcome gives a NULL correlation graded Weak.
    """
    return (
        _moments(clean, features, result, min_rows)
        .select(
            "Feature",
            rnd(F.col("_r"), 4).alias("Correlation"),
            _strength(F.col("_r")).alias("Strength"),
            "_order",
        )
        .orderBy("_order")
        .drop("_order")
    )


def correlation_significance(
    clean: DataFrame, features: Sequence[str] = FEATURES, result: str = "Result", min_rows: int = 10,
    alpha: float = 0.05,
) -> DataFrame:
    """Correlations with ``N``, the two-sided Student-t ``P_Value`` and ``Significant``."""
    m = _moments(clean, features, result, min_rows)
    p = student_t_two_sided_p(F.col("_r"), F.col("N"))
    return (
        m.select(
            "Feature",
            rnd(F.col("_r"), 4).alias("Correlation"),
            _strength(F.col("_r")).alias("Strength"),
            F.col("N").cast("long").alias("N"),
            p.alias("P_Value"),
            "_order",
        )
        .withColumn("Significant", F.coalesce(F.col("P_Value") < F.lit(alpha), F.lit(False)))
        .orderBy("_order")
        .drop("_order")
    )
