"""Cleaning and validation of the raw test log.

The raw log arrives as text. Cleaning types the four readings, the timestamp
and the result, and drops a row at the first check it fails, in this order:
a reading is missing, a reading is out of its valid range, the timestamp is
not a real ``yyyy-MM-dd HH:mm:ss`` instant, the result is not PASS or FAIL.

:func:`tag_rejects` evaluates all checks in one projection and names the
first failed check per row, so the clean log, the quarantine table and the
cleaning audit all come from a single pass over the raw data. The step-wise
operators (:func:`coerce_numeric` to :func:`fill_error_code`) expose each
stage on its own.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from failure_analytics.functions.expressions import (
    FAIL,
    PASS,
    normalize_result as normalized_result_expr,
    parse_reading,
    parse_timestamp,
)
from failure_analytics.sources.logs import DEFAULT_VALID_RANGES, LOG_COLUMNS, READINGS

# Reasons a raw row is rejected, in the order the checks apply.
MISSING_VALUE = "missing_value"
OUT_OF_RANGE = "out_of_range"
BAD_TIMESTAMP = "bad_timestamp"
INVALID_RESULT = "invalid_result"
REJECT_REASONS = (MISSING_VALUE, OUT_OF_RANGE, BAD_TIMESTAMP, INVALID_RESULT)

# Column order of the clean log (that of the raw header).
CLEAN_COLUMNS = LOG_COLUMNS
CLEAN_SCHEMA = (
    "Timestamp timestamp_ntz, Device_ID string, Batch_ID string, Test_Name string, "
    "Voltage double, Temperature double, Frequency double, Result string, "
    "Error_Code string, Execution_Time double"
)
REPORT_COLUMNS = (
    "rows_with_missing_values", "rows_out_of_range", "rows_bad_timestamp",
    "rows_invalid_result", "rows_removed", "rows_remaining",
)
_INF = float("inf")


def _bounds_row(valid_ranges: DataFrame | None, readings: Sequence[str]) -> DataFrame | None:
    """One row holding ``_lo_<reading>`` and ``_hi_<reading>`` for each reading.

    A reading that the table does not list falls back to its default bounds.
    The result is a global aggregate, so it is exactly one row whatever the
    size of the rule table, and can be broadcast safely.
    """
    if valid_ranges is None:
        return None
    aggs = []
    for c in readings:
        lo, hi = DEFAULT_VALID_RANGES.get(c, (None, None))
        name = F.col("Column_Name") == F.lit(c)
        aggs.append(F.coalesce(F.max(F.when(name, F.col("Min_Value"))), F.lit(lo).cast("double")).alias(f"_lo_{c}"))
        aggs.append(F.coalesce(F.max(F.when(name, F.col("Max_Value"))), F.lit(hi).cast("double")).alias(f"_hi_{c}"))
    return valid_ranges.agg(*aggs)


def _default_bounds_row(spark, readings: Sequence[str]) -> DataFrame:
    """The built-in valid ranges as the same one-row shape as :func:`_bounds_row`.

    An inline one-row table rather than literal columns, so the optimizer
    treats the bounds as columns of the joined side exactly as it does a rule
    table, and the rows never leave the JVM.
    """
    def sql_double(v):
        return "CAST(NULL AS DOUBLE)" if v is None else f"CAST({float(v)!r} AS DOUBLE)"

    values, names = [], []
    for c in readings:
        lo, hi = DEFAULT_VALID_RANGES.get(c, (None, None))
        values += [sql_double(lo), sql_double(hi)]
        names += [f"_lo_{c}", f"_hi_{c}"]
    return spark.sql(f"SELECT * FROM VALUES ({', '.join(values)}) AS bounds({', '.join(names)})")


def _attach_bounds(df: DataFrame, valid_ranges: DataFrame | None, readings: Sequence[str]):
    """Return ``(frame, lo, hi, bound_columns)`` with bound lookups for each reading.

    The bounds always arrive as a broadcast one-row side, built-in ones
    included. Besides making rule tables and defaults one plan, the join
    keeps the parsed readings in the projection below it: without it the
    optimizer folds that projection into the reject filter and parses each
    reading once per reference, several times slower.
    """
    bounds = _bounds_row(valid_ranges, readings)
    if bounds is None:
        bounds = _default_bounds_row(df.sparkSession, readings)
    joined = df.crossJoin(F.broadcast(bounds))
    return joined, (lambda c: F.col(f"_lo_{c}")), (lambda c: F.col(f"_hi_{c}")), bounds.columns


def _in_range(x: Column, lo: Column, hi: Column) -> Column:
    """Inclusive range test; a missing bound leaves that side open, infinities never pass."""
    finite = F.abs(x) < F.lit(_INF)
    return finite & (lo.isNull() | (x >= lo)) & (hi.isNull() | (x <= hi))


def _all(conds: list[Column]) -> Column:
    out = conds[0]
    for c in conds[1:]:
        out = out & c
    return out


def tag_rejects(raw: DataFrame, valid_ranges: DataFrame | None = None, readings: Sequence[str] = READINGS) -> DataFrame:
    """Raw rows with their typed values and the first failed check.

    Output: the ten raw text columns, the typed columns ``_Timestamp``,
    ``_Result``, ``_Error_Code`` and ``_<reading>``, and ``Reject_Reason``
    (NULL for a clean row). One row per input row.
    """
    parsed = raw.select(
        *[F.col(c) for c in raw.columns],
        *[parse_reading(F.col(c)).alias(f"_{c}") for c in readings],
        parse_timestamp(F.col("Timestamp")).alias("_Timestamp"),
        normalized_result_expr(F.col("Result")).alias("_Result"),
        F.coalesce(F.col("Error_Code"), F.lit("")).alias("_Error_Code"),
    )
    framed, lo, hi, extra = _attach_bounds(parsed, valid_ranges, readings)
    missing = ~_all([F.col(f"_{c}").isNotNull() for c in readings])
    out_of_range = ~_all([_in_range(F.col(f"_{c}"), lo(c), hi(c)) for c in readings])
    bad_time = F.col("_Timestamp").isNull()
    bad_result = ~F.coalesce(F.col("_Result").isin(PASS, FAIL), F.lit(False))
    reason = (
        F.when(missing, F.lit(MISSING_VALUE))
        .when(out_of_range, F.lit(OUT_OF_RANGE))
        .when(bad_time, F.lit(BAD_TIMESTAMP))
        .when(bad_result, F.lit(INVALID_RESULT))
    )
    return framed.withColumn("Reject_Reason", reason).drop(*extra)


def clean_from_tagged(tagged: DataFrame) -> DataFrame:
    """The clean log from :func:`tag_rejects` output."""
    return tagged.where(F.col("Reject_Reason").isNull()).select(
        F.col("_Timestamp").alias("Timestamp"),
        "Device_ID",
        "Batch_ID",
        "Test_Name",
        F.col("_Voltage").alias("Voltage"),
        F.col("_Temperature").alias("Temperature"),
        F.col("_Frequency").alias("Frequency"),
        F.col("_Result").alias("Result"),
        F.col("_Error_Code").alias("Error_Code"),
        F.col("_Execution_Time").alias("Execution_Time"),
    )


def rejects_from_tagged(tagged: DataFrame) -> DataFrame:
    """Rejected raw rows, as read, with their ``Reject_Reason``."""
    return tagged.where(F.col("Reject_Reason").isNotNull()).select(*LOG_COLUMNS, "Reject_Reason")


def report_aggregates(reason: Column | str = "Reject_Reason") -> list[Column]:
    """The six audit counters as aggregate expressions over tagged rows."""
    r = F.col(reason) if isinstance(reason, str) else reason
    per_reason = [F.count_if(r == F.lit(x)) for x in REJECT_REASONS]
    return [
        per_reason[0].alias("rows_with_missing_values"),
        per_reason[1].alias("rows_out_of_range"),
        per_reason[2].alias("rows_bad_timestamp"),
        per_reason[3].alias("rows_invalid_result"),
        F.count_if(r.isNotNull()).alias("rows_removed"),
        F.count_if(r.isNull()).alias("rows_remaining"),
    ]


def report_indicators(reason: str = "Reject_Reason") -> dict[str, Column]:
    """0/1 columns, one per check plus ``_kept``, whose sums give the audit counters.

    For an observed audit: Spark evaluates observed metrics row by row
    outside generated code, so the comparisons belong in the projection and
    the metrics should be plain sums of these columns. The flags compare a
    small integer code (the reason's position, 0 for a kept row), which
    measured about twice as fast as comparing the reason strings.
    """
    code = F.coalesce(F.array_position(F.array(*[F.lit(x) for x in REJECT_REASONS]), F.col(reason)), F.lit(0))
    flags = {f"_{name}": (code == F.lit(i + 1)).cast("long") for i, name in enumerate(REPORT_COLUMNS[: len(REJECT_REASONS)])}
    flags["_kept"] = (code == F.lit(0)).cast("long")
    return flags


def report_from_indicator_sums(sums: dict[str, int | None]) -> tuple[int, ...]:
    """The six audit counters, in report order, from the sums of :func:`report_indicators`."""
    per_check = [int(sums[f"_{name}"] or 0) for name in REPORT_COLUMNS[: len(REJECT_REASONS)]]
    return (*per_check, sum(per_check), int(sums["_kept"] or 0))


def clean_logs(raw: DataFrame, valid_ranges: DataFrame | None = None) -> DataFrame:
    """Typed, validated log: one row per surviving raw row, repeats kept, unordered.

    Readings are doubles, ``Timestamp`` a zone-less timestamp, ``Result`` PASS
    or FAIL, and a missing ``Error_Code`` the empty string. Keys are kept as
    read (NULL stays NULL).
    """
    return clean_from_tagged(tag_rejects(raw, valid_ranges))


def cleaning_report(raw: DataFrame, valid_ranges: DataFrame | None = None) -> DataFrame:
    """One-row audit: rows removed by each check (first failure only) and rows kept."""
    return tag_rejects(raw, valid_ranges).agg(*report_aggregates())


def quarantine_rejects(raw: DataFrame, valid_ranges: DataFrame | None = None) -> DataFrame:
    """Rejected raw rows with the first check they failed."""
    return rejects_from_tagged(tag_rejects(raw, valid_ranges))


def reject_summary(rejects: DataFrame) -> DataFrame:
    """Rejected rows per ``Reject_Reason`` and ``Batch_ID``, most first.

    Shows which batches feed dirty rows and which check they fail; a missing
    batch is a group of its own. The counts combine map-side, so a batch
    holding most rejects still shuffles one partial row per task.
    """
    return (
        rejects.groupBy("Reject_Reason", "Batch_ID")
        .agg(F.count(F.lit(1)).alias("Rejected_Rows"))
        .orderBy(F.desc("Rejected_Rows"), F.asc("Reject_Reason"), F.asc_nulls_first("Batch_ID"))
    )


# Step-wise operators -------------------------------------------------------


def _computed_once(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """``df`` with ``columns`` replaced, each evaluated once per row.

    The new values pass through a one-element ``inline`` generator. A later
    filter on them cannot be pushed below a generator, so the optimizer never
    copies the parsing expressions into that filter as well as into the
    projection (chained steps would otherwise parse each value once per step).
    """
    names = df.columns
    values = F.inline(F.array(F.struct(*[expr.alias(name) for name, expr in columns.items()])))
    return df.select(*[c for c in names if c not in columns], values).select(*names)


def coerce_numeric(raw: DataFrame, readings: Sequence[str] = READINGS) -> DataFrame:
    """Turn the reading columns into doubles; text that is no number becomes NULL."""
    return _computed_once(raw, {c: parse_reading(F.col(c)) for c in readings})


def drop_missing(df: DataFrame, readings: Sequence[str] = READINGS) -> DataFrame:
    """Keep rows whose readings are all present."""
    return df.where(_all([F.col(c).isNotNull() for c in readings]))


def filter_ranges(df: DataFrame, valid_ranges: DataFrame | None = None, readings: Sequence[str] = READINGS) -> DataFrame:
    """Keep rows whose readings lie within their inclusive valid ranges."""
    framed, lo, hi, extra = _attach_bounds(df, valid_ranges, readings)
    return framed.where(_all([_in_range(F.col(c), lo(c), hi(c)) for c in readings])).drop(*extra)


def parse_timestamps(df: DataFrame) -> DataFrame:
    """Parse ``Timestamp`` as a zone-less timestamp and drop rows where it is not valid."""
    return _computed_once(df, {"Timestamp": parse_timestamp(F.col("Timestamp"))}).where(F.col("Timestamp").isNotNull())


def normalize_result(df: DataFrame) -> DataFrame:
    """Strip and upper-case ``Result`` and keep rows reading PASS or FAIL."""
    return _computed_once(df, {"Result": normalized_result_expr(F.col("Result"))}).where(F.col("Result").isin(PASS, FAIL))


def fill_error_code(df: DataFrame) -> DataFrame:
    """Replace a missing ``Error_Code`` by the empty string; other codes stay verbatim."""
    return df.withColumn("Error_Code", F.coalesce(F.col("Error_Code"), F.lit("")))


# Ordering ------------------------------------------------------------------

TIME_ORDER = (
    "Timestamp", "Device_ID", "Batch_ID", "Test_Name", "Result", "Error_Code",
    "Voltage", "Temperature", "Frequency", "Execution_Time",
)


def sort_by_time(clean: DataFrame) -> DataFrame:
    """The clean log in ascending time order, ties broken by the other columns, NULLs first."""
    return clean.orderBy(*[F.col(c).asc_nulls_first() for c in TIME_ORDER])


def preview_logs(clean: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` clean rows in time order (a top-n, not a full sort)."""
    return sort_by_time(clean).limit(n)
