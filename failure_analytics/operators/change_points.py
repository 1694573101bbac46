"""Days on which a failure rate moved to a new level."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from failure_analytics.functions.expressions import counts, pct
from failure_analytics.operators.trends import per_test_and_whole_log


def _negative_log_likelihood(total: np.ndarray, failures: np.ndarray) -> np.ndarray:
    """Of the outcomes of each segment, if its runs fail at the segment's own rate."""
    passes = total - failures
    parts = (k * np.log(np.where(k > 0, k / total, 1.0)) for k in (failures, passes))
    return -sum(parts)


def segment_starts(total: np.ndarray, failures: np.ndarray) -> list[int]:
    """Where the segments of a daily series begin, ascending, so that their summed cost is smallest.

    A segment costs the negative log-likelihood of its outcomes plus 1.5 times
    the logarithm of the number of days. The search is exact. It goes through
    the days once, and gives up a start for good when even a free cut at the
    present day would do as well, which leaves few starts to compare.
    """
    days = len(total)
    runs, fails = (np.concatenate(([0.0], np.cumsum(x, dtype="float64"))) for x in (total, failures))
    price = 1.5 * np.log(days)
    best, came_from = np.zeros(days + 1), np.zeros(days + 1, "int64")
    starts = np.zeros(1, "int64")
    for day in range(1, days + 1):
        cost = best[starts] + _negative_log_likelihood(runs[day] - runs[starts], fails[day] - fails[starts])
        least = int(np.argmin(cost))
        best[day], came_from[day] = cost[least] + price, starts[least]
        slack = 1e-9 * (1 + abs(best[day]))  # rounding never rules out a start
        starts = np.append(starts[cost <= best[day] + slack], day)
    found = [days]
    while found[-1] > 0:
        found.append(int(came_from[found[-1]]))
    return found[:0:-1]


def rate_change_points(clean: DataFrame) -> DataFrame:
    """Periods of a steady failure rate, per test and for the whole log (NULL ``Test_Name``).

    Each period but the first of its series begins on a day on which the rate
    shifted. Days without runs are skipped, and so are those of 1970, which are
    clock resets. The log is read once and reduced to daily counts, so a task
    holds one row for each day of one test.
    """
    daily = (
        clean.where(F.year("Timestamp") != 1970).groupBy("Test_Name", F.to_date("Timestamp").alias("Date")).agg(*counts())
    )

    def segments(series: pd.DataFrame) -> pd.DataFrame:
        series = series.sort_values("Date", ignore_index=True)
        starts = segment_starts(series["Total"].to_numpy(), series["Failures"].to_numpy())
        segment = np.searchsorted(starts, series.index, side="right")
        return series.groupby(segment).agg(
            Test_Name=("_test", lambda names: names.iloc[0]),
            Start_Date=("Date", "min"),
            End_Date=("Date", "max"),
            Total=("Total", "sum"),
            Failures=("Failures", "sum"),
        )

    schema = "Test_Name string, Start_Date date, End_Date date, Total long, Failures long"
    return (
        per_test_and_whole_log(daily, "Date")
        .groupBy("_whole", "_test")
        .applyInPandas(segments, schema)
        .withColumn("Failure_Rate_Pct", pct())
        .orderBy(F.asc_nulls_last("Test_Name"), "Start_Date")
    )
