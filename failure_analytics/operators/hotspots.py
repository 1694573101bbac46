"""What failures depend on: batch rates adjusted for test conditions, and combinations that fail unusually often.

Both start from one count per batch, test, temperature bin and voltage bin, so
the log is read once and everything after works on counts.
"""

from __future__ import annotations

from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from failure_analytics.functions.expressions import counts, pct
from failure_analytics.functions.stats import binomial_upper_tail
from failure_analytics.operators.rates import with_bin_label

KIND = ["Test_Name", "Temperature_bin", "Voltage_bin"]
FACTORS = ["Batch_ID", *KIND]


def condition_counts(clean: DataFrame, bin_edges: DataFrame | None = None) -> DataFrame:
    """Runs and failures per batch, test, temperature bin and voltage bin; a missing value or bin is NULL."""
    binned = with_bin_label(with_bin_label(clean, "Temperature", bin_edges), "Voltage", bin_edges)
    return binned.groupBy(*FACTORS).agg(*counts())


def _sums() -> list[Column]:
    return [F.sum("Total").alias("Total"), F.sum("Failures").alias("Failures")]


def _same(a: str, b: str, columns: list[str]) -> Column:
    return reduce(and_, [F.col(f"{a}.{c}").eqNullSafe(F.col(f"{b}.{c}")) for c in columns])


def adjusted_batch_rates(clean: DataFrame, bin_edges: DataFrame | None = None) -> DataFrame:
    """Failures of each batch against those to expect from the tests and conditions it ran under.

    ``Expected`` charges every run of the batch with the failed share of all
    runs of the same test, temperature bin and voltage bin. ``Ratio`` above 1
    means that the batch fails more than its testing explains; it is NULL if
    nothing was to be expected. ``Adjusted_Rate_Pct`` is the ratio times the
    overall rate. Runs without a batch count towards the shares only.
    """
    cells = condition_counts(clean, bin_edges)
    shares = cells.groupBy(*KIND).agg((F.sum("Failures") / F.sum("Total")).alias("_share"))
    overall = cells.agg(F.try_divide(F.sum("Failures"), F.sum("Total")).alias("_overall"))
    ratio = F.try_divide(F.col("Failures"), F.col("Expected"))
    # Dropping the NULL batch by a count keeps that filter out of the scan, which the shares can then reuse.
    return (
        cells.alias("cell")
        .join(shares.alias("kind"), _same("cell", "kind", KIND))
        .groupBy("Batch_ID")
        .agg(*_sums(), F.sum(F.col("Total") * F.col("_share")).alias("Expected"), F.count("Batch_ID").alias("_named"))
        .where(F.col("_named") > 0)
        .crossJoin(F.broadcast(overall))
        .select("Batch_ID", "Total", "Failures", "Expected", ratio.alias("Ratio"), (ratio * F.col("_overall") * 100).alias("Adjusted_Rate_Pct"))
        .orderBy("Batch_ID")
    )


def failure_hotspots(clean: DataFrame, bin_edges: DataFrame | None = None, factor: float = 2.0, level: float = 0.05) -> DataFrame:
    """The broadest combinations of batch, test, temperature and voltage that fail far more often than the log.

    A combination fixes one to four of the columns and leaves the others free
    (NULL). It is hot if its rate exceeds ``factor`` times the overall one and
    chance explains that with a probability below ``level``, divided by the
    number of combinations looked at. A combination is left out if a broader
    one that contains it is hot too.
    """
    free = [F.grouping(c).alias(f"_free_{c}") for c in FACTORS]
    groups = condition_counts(clean, bin_edges).cube(*FACTORS).agg(*_sums(), *free)
    is_free = [F.col(f"_free_{c}") == 1 for c in FACTORS]
    whole_log = reduce(and_, is_free)
    # A fixed column without a value matches no run.
    named = ~whole_log & reduce(and_, [f | F.col(c).isNotNull() for f, c in zip(is_free, FACTORS)])
    overall = groups.agg(F.max(F.when(whole_log, F.col("Failures") / F.col("Total"))).alias("_p"), F.count_if(named).alias("_tried"))
    elevated = (
        groups.where(named)
        .withColumn("Failure_Rate_Pct", pct())
        .crossJoin(F.broadcast(overall))
        .where(F.col("Failure_Rate_Pct") > F.lit(100.0 * factor) * F.col("_p"))
    )
    chance = binomial_upper_tail(F.col("Failures"), F.col("Total"), F.col("_p"))
    hot = elevated.where(chance * F.col("_tried") < level).select(*FACTORS, "Total", "Failures", "Failure_Rate_Pct")

    # Free some fixed columns of each hot combination, in every way, and look for the result among the hot ones.
    ways = F.explode(F.sequence(F.lit(1), F.lit(2 ** len(FACTORS) - 2))).alias("_way")
    kept = [F.when(F.col("_way").bitwiseAND(F.lit(1 << i)) > 0, F.col(f"_own_{c}")).alias(c) for i, c in enumerate(FACTORS)]
    own = [F.col(c).alias(f"_own_{c}") for c in FACTORS]
    broader = hot.select(*own, ways).select(*[f"_own_{c}" for c in FACTORS], *kept)
    fixes_some = reduce(or_, [F.col(c).isNotNull() for c in FACTORS])
    fixes_fewer = reduce(or_, [F.col(c).isNull() & F.col(f"_own_{c}").isNotNull() for c in FACTORS])
    covered = (
        broader.where(fixes_some & fixes_fewer).alias("broad")
        .join(hot.alias("hot"), _same("broad", "hot", FACTORS), "left_semi")
        .select(*[F.col(f"_own_{c}").alias(c) for c in FACTORS])
    )
    return hot.alias("hot").join(covered.alias("covered"), _same("hot", "covered", FACTORS), "left_anti")
