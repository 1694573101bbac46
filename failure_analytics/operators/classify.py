"""Failure extraction, classification by error code, and failure summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from failure_analytics.functions.expressions import WHITESPACE, decimal_mean, is_fail, rnd
from failure_analytics.sources.logs import DEFAULT_TAXONOMY, UNKNOWN_CATEGORY, default_taxonomy


def extract_failures(clean: DataFrame) -> DataFrame:
    """Clean rows whose result is FAIL, unchanged, NULL keys included."""
    return clean.where(is_fail())


def classify_failures(failures: DataFrame, taxonomy: DataFrame | None = None) -> DataFrame:
    """Append ``Failure_Category`` by exact lookup of ``Error_Code``; no match is Unknown.

    With a taxonomy table the lookup is a left equi-join on the code. The
    planner broadcasts the taxonomy only when its measured size is below the
    broadcast threshold, so a large taxonomy falls back to a shuffle join
    instead of being shipped to every executor. Without a table the default
    taxonomy is applied as a map literal.
    """
    if taxonomy is None:
        pairs = [F.lit(x) for kv in DEFAULT_TAXONOMY.items() for x in kv]
        category = F.try_element_at(F.create_map(*pairs), F.col("Error_Code"))
        return failures.withColumn("Failure_Category", F.coalesce(category, F.lit(UNKNOWN_CATEGORY)))
    lookup = taxonomy.select(
        F.col("Error_Code").alias("_code"), F.col("Failure_Category").alias("_category")
    )
    joined = failures.join(lookup, failures["Error_Code"] == lookup["_code"], "left")
    return joined.select(
        *[failures[c] for c in failures.columns],
        F.coalesce(F.col("_category"), F.lit(UNKNOWN_CATEGORY)).alias("Failure_Category"),
    )


def error_summary(classified: DataFrame) -> DataFrame:
    """Failures per (Error_Code, Test_Name, Failure_Category) with mean conditions.

    Rows with a NULL test are left out; the empty code is a group of its own.
    Ordered by Count descending, then the keys ascending.
    """
    keys = ["Error_Code", "Test_Name", "Failure_Category"]
    return (
        classified.where(F.col("Test_Name").isNotNull())
        .groupBy(*keys)
        .agg(
            F.count(F.lit(1)).alias("Count"),
            decimal_mean("Temperature", 1).alias("Avg_Temperature"),
            decimal_mean("Voltage", 3).alias("Avg_Voltage"),
            decimal_mean("Execution_Time", 1).alias("Avg_Execution_Time"),
        )
        .orderBy(F.desc("Count"), *keys)
    )


def category_summary(classified: DataFrame) -> DataFrame:
    """Failures per category with distinct codes and mean conditions, all failures counted."""
    return (
        classified.groupBy("Failure_Category")
        .agg(
            F.count(F.lit(1)).alias("Count"),
            F.count_distinct("Error_Code").alias("Unique_Error_Codes"),
            decimal_mean("Temperature", 1).alias("Avg_Temperature"),
            decimal_mean("Voltage", 3).alias("Avg_Voltage"),
        )
        .orderBy(F.desc("Count"), "Failure_Category")
    )


def top_error_codes(summary: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` most frequent (code, test) groups of :func:`error_summary`, ranked and labelled."""
    order = [F.desc("Count"), F.asc("Error_Code"), F.asc("Test_Name"), F.asc("Failure_Category")]
    top = summary.orderBy(*order).limit(n)
    return (
        top.withColumn("Rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
        .select(
            "Rank", "Error_Code", "Test_Name", "Failure_Category", "Count",
            F.concat(F.col("Error_Code"), F.lit(" ("), F.col("Test_Name"), F.lit(")")).alias("Label"),
        )
        .orderBy("Rank")
    )


def category_share(summary: DataFrame) -> DataFrame:
    """Each category's percentage of all failures, rounded half to even to 1 decimal."""
    total = summary.agg(F.sum("Count").alias("_all"))
    return (
        summary.crossJoin(F.broadcast(total))
        .select(
            "Failure_Category",
            "Count",
            rnd(F.col("Count") / F.col("_all") * F.lit(100.0), 1).alias("Share_Pct"),
        )
        .orderBy(F.desc("Count"), "Failure_Category")
    )


def unmatched_error_codes(failures: DataFrame, taxonomy: DataFrame | None = None) -> DataFrame:
    """Logged codes that the taxonomy lacks, with their failures and the known code each most likely means.

    That is the longest known code which the text begins with, whatever the case
    of A to Z, and which ends there as a word. White space before it is ignored.
    Each text is cut to the lengths that known codes have, so that codes are
    found by equality.
    """
    known = default_taxonomy(failures.sparkSession) if taxonomy is None else taxonomy
    fold = lambda c: F.translate(c, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    logged = failures.groupBy("Error_Code").agg(F.count(F.lit(1)).alias("Failures"))
    unmatched = logged.join(known.select("Error_Code"), "Error_Code", "left_anti")

    codes = known.select(
        fold(F.col("Error_Code")).alias("_folded"), F.struct((-F.char_length("Error_Code")).alias("order"), "Error_Code", "Failure_Category").alias("_known")
    )
    lengths = known.agg(F.collect_set(F.char_length("Error_Code")).alias("_lengths"))  # one row
    text = F.ltrim("Error_Code", F.lit(WHITESPACE))
    begins = unmatched.withColumn("_text", text).crossJoin(F.broadcast(lengths)).select("Error_Code", "_text", F.explode("_lengths").alias("_length"))
    ends_there = ~F.substring("_text", F.col("_length") + 1, F.lit(1)).rlike("[\\p{L}\\p{Nd}_]")
    cut = begins.where(ends_there).select("Error_Code", fold(F.substring("_text", F.lit(1), F.col("_length"))).alias("_folded"))
    meant = cut.join(codes, "_folded").groupBy("Error_Code").agg(F.min("_known").alias("_known"))
    return unmatched.join(meant, "Error_Code", "left").select(
        "Error_Code", "Failures", F.col("_known.Error_Code").alias("Known_Code"), F.col("_known.Failure_Category").alias("Failure_Category")
    ).orderBy(F.desc("Failures"), "Error_Code")
