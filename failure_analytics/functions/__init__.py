"""Reusable column expressions and statistics helpers."""

from failure_analytics.functions.expressions import (
    FAIL,
    NA_TOKENS,
    PASS,
    counts,
    decimal_mean,
    is_fail,
    mean_of_hundredths,
    normalize_result,
    parse_reading,
    parse_timestamp,
    pct,
    rnd,
    rolling_mean_of_hundredths,
    strip_ws,
)
from failure_analytics.functions.stats import student_t_two_sided_p, zscore_columns

__all__ = [
    "FAIL",
    "NA_TOKENS",
    "PASS",
    "counts",
    "decimal_mean",
    "is_fail",
    "mean_of_hundredths",
    "normalize_result",
    "parse_reading",
    "parse_timestamp",
    "pct",
    "rnd",
    "rolling_mean_of_hundredths",
    "strip_ws",
    "student_t_two_sided_p",
    "zscore_columns",
]
