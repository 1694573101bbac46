"""Structured Streaming versions of cleaning, classification and the running aggregates.

The raw log is read as an unbounded file stream. No watermark is set, so
late rows (hours, weeks or a 1970 clock reset) are never dropped: they are
cleaned like any other row and update the groups they fall into.

Fault tolerance comes from the query checkpoint plus idempotent sinks:

- Append streams (clean rows, rejects, classified failures) write each
  micro-batch to its own ``micro_batch=<n>`` folder with overwrite. A batch that
  is replayed after a failure rewrites exactly its own folder, so no row is
  lost or written twice.
- Running aggregates keep their per-key counts in Spark's state store and
  emit the complete result every micro-batch. The sink first replaces a
  snapshot of those counts, then rebuilds the published table (z-scores,
  rates, spike days) from that snapshot, so a replayed batch reproduces the
  same tables.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from failure_analytics.functions.expressions import counts, is_fail, pct
from failure_analytics.operators import anomalies as an
from failure_analytics.operators import classify as cl
from failure_analytics.operators import cleaning as cn
from failure_analytics.operators.trends import iso_week, iso_year
from failure_analytics.plans.inputs import is_directory
from failure_analytics.sources.logs import FILE_SCHEMA, select_log_columns
from failure_analytics.sources.sinks import write_table

BATCH_COLUMN = "micro_batch"
# Files of one micro-batch, which bounds what a stream holds at once.
MAX_FILES = 1000
# Spark forgets files much older than the newest and would skip them when they
# arrive late; at this age none is skipped, and all file names stay in the checkpoint.
MAX_FILE_AGE = "36500d"


def stream_raw_logs(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The raw test log as a stream of text rows, NA tokens as NULL.

    ``path`` is a folder of Parquet files (new files are picked up as they
    arrive) or a single Parquet file.
    """
    source = path.rstrip("/")
    if not is_directory(spark, source):
        parent, _, name = source.rpartition("/")
        source = f"{parent}/{{{name}}}"
    try:
        select_log_columns(spark.read.parquet(source))  # fails when a column is missing
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":  # no file has arrived yet
            raise
    reader = (
        spark.readStream.schema(FILE_SCHEMA)
        .option("maxFilesPerTrigger", int(max_files_per_trigger or MAX_FILES))
        .option("maxFileAge", MAX_FILE_AGE)
    )
    return select_log_columns(reader.parquet(source))


def read_appended(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Rows of an append table written by these streams, without the batch column."""
    if not is_directory(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.parquet(path).drop(BATCH_COLUMN)


def _fail_on_replaced_files(checkpoint_dir: str) -> None:
    """Raise an error if a file that the stream has read was written anew since.

    A stream reads each path once. The rows of a replaced file would be missing
    from its result without notice.
    """
    spark = SparkSession.active()
    log = f"{checkpoint_dir.rstrip('/')}/sources/0"
    if not is_directory(spark, log):
        return
    path = F.regexp_replace("path", "^([a-z0-9]+):/+", "$1:/")
    entries = spark.read.text(log).where(F.col("value").startswith("{")).select(F.from_json("value", "path string, timestamp long").alias("e"))
    read = entries.select("e.*").groupBy(path.alias("file")).agg(F.max("timestamp").alias("timestamp"))
    folders = [row[0] for row in read.select(F.regexp_replace("file", "/[^/]*$", "")).distinct().collect()]
    folders = [folder for folder in folders if is_directory(spark, folder)]
    if not folders:
        return
    now = spark.read.format("binaryFile").load(folders).select(path.alias("file"), F.unix_millis("modificationTime").alias("written"))
    replaced = read.join(now, "file").where(F.col("written") != F.col("timestamp")).first()
    if replaced:
        raise ValueError(f"{replaced['file']} was replaced after the stream had read it; start the stream with a new checkpoint and output")


def _run(query_builder, checkpoint_dir: str, trigger: dict | None):
    """Start a stream and, for a run-to-completion trigger, wait until it ends."""
    _fail_on_replaced_files(checkpoint_dir)
    trig = trigger if trigger is not None else {"availableNow": True}
    q = query_builder.option("checkpointLocation", checkpoint_dir).trigger(**trig).start()
    if trig.get("availableNow") or trig.get("once"):
        q.awaitTermination()
    return q


def stream_clean_logs(
    spark: SparkSession,
    source_path: str,
    valid_ranges: DataFrame | None,
    clean_dir: str,
    quarantine_dir: str,
    checkpoint_dir: str,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
):
    """Append clean rows to ``clean_dir`` and rejects (with reason) to ``quarantine_dir``.

    Each micro-batch is cleaned exactly as the batch job cleans, with the
    valid ranges broadcast as one row. Returns the started query (finished
    when the default run-to-completion trigger is used).
    """
    raw = stream_raw_logs(spark, source_path, max_files_per_trigger)

    def sink(batch: DataFrame, batch_id: int) -> None:
        # Cleaned once for each table: keeping all rows with their raw and typed values takes longer, and far more memory.
        tagged = cn.tag_rejects(batch, valid_ranges)
        write_table(cn.clean_from_tagged(tagged), f"{clean_dir}/{BATCH_COLUMN}={batch_id}")
        write_table(cn.rejects_from_tagged(tagged), f"{quarantine_dir}/{BATCH_COLUMN}={batch_id}")

    return _run(raw.writeStream.foreachBatch(sink), checkpoint_dir, trigger)


def stream_classified_failures(
    spark: SparkSession,
    source_path: str,
    valid_ranges: DataFrame | None,
    taxonomy: DataFrame | None,
    failures_dir: str,
    checkpoint_dir: str,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
):
    """Append the classified failures of each micro-batch to ``failures_dir``."""
    raw = stream_raw_logs(spark, source_path, max_files_per_trigger)

    def sink(batch: DataFrame, batch_id: int) -> None:
        clean = cn.clean_logs(batch, valid_ranges)
        classified = cl.classify_failures(cl.extract_failures(clean), taxonomy)
        write_table(classified, f"{failures_dir}/{BATCH_COLUMN}={batch_id}")

    return _run(raw.writeStream.foreachBatch(sink), checkpoint_dir, trigger)


def _running_aggregate(
    spark: SparkSession,
    aggregated: DataFrame,
    snapshot_dir: str,
    publish: Callable[[DataFrame], DataFrame],
    table_dir: str,
    checkpoint_dir: str,
    trigger: dict | None,
):
    """Keep ``aggregated`` current in the state store and republish after each micro-batch."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_table(batch, snapshot_dir)
        write_table(publish(spark.read.parquet(snapshot_dir)), table_dir)

    return _run(aggregated.writeStream.outputMode("complete").foreachBatch(sink), checkpoint_dir, trigger)


def _clean_stream(spark, source_path, valid_ranges, max_files_per_trigger) -> DataFrame:
    return cn.clean_logs(stream_raw_logs(spark, source_path, max_files_per_trigger), valid_ranges)


def stream_cleaning_report(spark, source_path, valid_ranges, table_dir, checkpoint_dir,
                           trigger=None, max_files_per_trigger=None):
    """Keep the six cleaning counters of all rows read so far in a one-row table."""
    tagged = cn.tag_rejects(stream_raw_logs(spark, source_path, max_files_per_trigger), valid_ranges)
    audit = tagged.agg(*cn.report_aggregates())
    return _running_aggregate(spark, audit, f"{table_dir}_state", lambda s: s, table_dir, checkpoint_dir, trigger)


def stream_daily_failure_counts(spark, source_path, valid_ranges, table_dir, checkpoint_dir,
                                trigger=None, max_files_per_trigger=None):
    """Keep one row per day with failures: ``Date``, ``Daily_Failures``."""
    clean = _clean_stream(spark, source_path, valid_ranges, max_files_per_trigger)
    daily = (
        clean.where(is_fail())
        .groupBy(F.to_date("Timestamp").alias("Date"))
        .agg(F.count(F.lit(1)).alias("Daily_Failures"))
    )
    return _running_aggregate(spark, daily, f"{table_dir}_state", lambda s: s, table_dir, checkpoint_dir, trigger)


def stream_daily_rate(spark, source_path, valid_ranges, table_dir, checkpoint_dir,
                      trigger=None, max_files_per_trigger=None):
    """Keep the daily failure rate: ``Date``, ``Total``, ``Failures``, ``Failure_Rate_Pct``."""
    clean = _clean_stream(spark, source_path, valid_ranges, max_files_per_trigger)
    daily = clean.groupBy(F.to_date("Timestamp").alias("Date")).agg(*counts())
    return _running_aggregate(
        spark, daily, f"{table_dir}_state",
        lambda s: s.withColumn("Failure_Rate_Pct", pct()),
        table_dir, checkpoint_dir, trigger,
    )


def stream_weekly_rate(spark, source_path, valid_ranges, table_dir, checkpoint_dir,
                       trigger=None, max_files_per_trigger=None):
    """Keep the ISO-week failure rate: ``Year``, ``Week``, ``Total``, ``Failures``, ``Failure_Rate_Pct``.

    Late rows update the week they belong to, however old; the state holds
    one row per week seen.
    """
    clean = _clean_stream(spark, source_path, valid_ranges, max_files_per_trigger)
    weekly = clean.groupBy(iso_year("Timestamp").alias("Year"), iso_week("Timestamp").alias("Week")).agg(*counts())
    return _running_aggregate(
        spark, weekly, f"{table_dir}_state",
        lambda s: s.withColumn("Failure_Rate_Pct", pct()),
        table_dir, checkpoint_dir, trigger,
    )


def _group_counts(clean: DataFrame, key: str) -> DataFrame:
    return clean.where(F.col(key).isNotNull()).groupBy(key).agg(*counts())


def stream_batch_zscores(spark, source_path, valid_ranges, table_dir, checkpoint_dir,
                         threshold=2.5, trigger=None, max_files_per_trigger=None):
    """Keep per-batch counts and republish the batch z-scores of all rows read so far."""
    clean = _clean_stream(spark, source_path, valid_ranges, max_files_per_trigger)

    def publish(state: DataFrame) -> DataFrame:
        rates = state.withColumn("Failure_Rate", F.try_divide(F.col("Failures"), F.col("Total")))
        return an.zscore(rates, threshold)

    return _running_aggregate(spark, _group_counts(clean, "Batch_ID"), f"{table_dir}_state", publish,
                              table_dir, checkpoint_dir, trigger)


def stream_device_zscores(spark, source_path, valid_ranges, table_dir, checkpoint_dir,
                          threshold=3.0, min_tests=3, trigger=None, max_files_per_trigger=None):
    """Keep per-device counts and republish the device z-scores (devices with enough tests)."""
    clean = _clean_stream(spark, source_path, valid_ranges, max_files_per_trigger)

    def publish(state: DataFrame) -> DataFrame:
        rates = (
            state.where(F.col("Total") >= F.lit(min_tests))
            .withColumn("Failure_Rate", F.try_divide(F.col("Failures"), F.col("Total")))
        )
        return an.zscore(rates, threshold, flag="Is_Outlier")

    return _running_aggregate(spark, _group_counts(clean, "Device_ID"), f"{table_dir}_state", publish,
                              table_dir, checkpoint_dir, trigger)


def stream_spike_days(spark, source_path, valid_ranges, table_dir, checkpoint_dir,
                      window_days=14, sigma=2.5, trigger=None, max_files_per_trigger=None):
    """Keep per-day failure counts and republish the spike days over the gap-filled days."""
    clean = _clean_stream(spark, source_path, valid_ranges, max_files_per_trigger)
    daily = (
        clean.where(is_fail())
        .groupBy(F.to_date("Timestamp").alias("Date"))
        .agg(F.count(F.lit(1)).alias("Daily_Failures"))
    )

    def publish(state: DataFrame) -> DataFrame:
        span = state.agg(F.min("Date").alias("_first"), F.max("Date").alias("_last"))
        spine = span.select(F.explode(F.sequence("_first", "_last", F.expr("INTERVAL 1 DAY"))).alias("Date"))
        filled = spine.join(state, "Date", "left").select(
            "Date", F.coalesce(F.col("Daily_Failures"), F.lit(0)).cast("long").alias("Daily_Failures")
        )
        return an.spike_days(filled, window_days, sigma)

    return _running_aggregate(spark, daily, f"{table_dir}_state", publish, table_dir, checkpoint_dir, trigger)
