"""A streamed clean log that holds every run once, however late a repeated upload arrives.

The table is kept by day. A micro-batch rewrites only the days that its rows
fall on: the stored runs of those days and the new rows are counted together
and written below ``runs/micro_batch=<n>``. Then ``days/micro_batch=<n>`` lists
those days, which makes the new version current. The table itself is the
stream's memory, so no run is ever forgotten and no state store grows with the
log. A replayed micro-batch starts from the versions before it and writes the
same again. Superseded versions stay on disk until you delete them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from failure_analytics.operators import cleaning as cn
from failure_analytics.plans.inputs import is_directory
from failure_analytics.sources.sinks import write_table
from failure_analytics.streaming.jobs import BATCH_COLUMN, _clean_stream, _run

RUN_SCHEMA = f"{cn.CLEAN_SCHEMA}, Copies bigint"


def read_deduplicated(spark: SparkSession, table_dir: str, before: int | None = None, days: list | None = None) -> DataFrame:
    """One row per run with its number of uploads: the current version of each day.

    ``before`` leaves out that micro-batch and later ones, and ``days`` all other days.
    """
    folders = []
    if is_directory(spark, f"{table_dir}/days"):
        versions = spark.read.schema(f"Date date, {BATCH_COLUMN} bigint").parquet(f"{table_dir}/days")
        if before is not None:
            versions = versions.where(F.col(BATCH_COLUMN) < before)
        if days is not None:
            versions = versions.where(F.col("Date").isin(days))
        # One row for each day of the calendar that has runs.
        current = versions.groupBy("Date").agg(F.max(BATCH_COLUMN).alias("version")).collect()
        folders = [f"{table_dir}/runs/{BATCH_COLUMN}={row['version']}/Date={row['Date']}" for row in current]
    if not folders:
        return spark.createDataFrame([], RUN_SCHEMA)
    return spark.read.schema(RUN_SCHEMA).parquet(*folders)


def _has_versions(spark: SparkSession, table_dir: str, before: int) -> bool:
    """Whether a micro-batch before this one has stored any day."""
    if not is_directory(spark, f"{table_dir}/days"):
        return False
    versions = spark.read.schema(f"Date date, {BATCH_COLUMN} bigint").parquet(f"{table_dir}/days")
    return not versions.where(F.col(BATCH_COLUMN) < before).isEmpty()


def stream_deduplicate_logs(spark, source_path, valid_ranges, table_dir, checkpoint_dir, trigger=None, max_files_per_trigger=None):
    """Keep one row per run of all rows read so far, with its number of uploads in ``Copies``.

    Read the table with :func:`read_deduplicated`.
    """
    clean = _clean_stream(spark, source_path, valid_ranges, max_files_per_trigger)
    day = F.to_date("Timestamp")

    def sink(batch: DataFrame, batch_id: int) -> None:
        runs = batch.select(*cn.CLEAN_COLUMNS, F.lit(1).cast("long").alias("Copies"))
        if _has_versions(spark, table_dir, batch_id):
            days = [row[0] for row in batch.select(day).distinct().collect()]
            runs = runs.unionByName(read_deduplicated(spark, table_dir, batch_id, days))
        runs = runs.groupBy(*cn.CLEAN_COLUMNS).agg(F.sum("Copies").alias("Copies"))
        # The runs are shuffled once, to count them, and written as they lie.
        path = f"{table_dir}/runs/{BATCH_COLUMN}={batch_id}"
        runs.withColumn("Date", day).write.mode("overwrite").partitionBy("Date").parquet(path)
        listed = spark.read.schema(f"{RUN_SCHEMA}, Date date").parquet(path).select("Date").distinct()
        write_table(listed.coalesce(1), f"{table_dir}/days/{BATCH_COLUMN}={batch_id}")

    return _run(clean.writeStream.foreachBatch(sink), checkpoint_dir, trigger)
