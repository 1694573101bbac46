"""Batch jobs that write analysis results as tables.

A job scans the raw log once: the cleaning pass writes the clean log and
collects the audit counters on the side (a Spark ``Observation``), so no
second pass over the raw data is needed. Every other result is derived from
the written clean log or from smaller written results, never recomputed
from the raw text. Heavy base aggregates (per batch, per device, per day)
are written once and reused by all results built on them, which cuts the
lineage and keeps each Spark job short.

All tables are replaced on every run; a rerun after a failure leaves exactly
one run's rows in each table. Intermediate tables that are not requested go
to a scratch folder below the checkpoint root, which the job removes at the
end (it only ever removes the folder it created).
"""

from __future__ import annotations

import threading
from collections.abc import Callable, Sequence
from concurrent.futures import Future, ThreadPoolExecutor

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from failure_analytics.operators import anomalies as an
from failure_analytics.operators import classify as cl
from failure_analytics.operators import cleaning as cn
from failure_analytics.operators import correlation as co
from failure_analytics.operators import dashboard as db
from failure_analytics.operators import rates as ra
from failure_analytics.operators import repairs
from failure_analytics.operators import report as rp
from failure_analytics.operators import runs as ru
from failure_analytics.operators import trends as tr
from failure_analytics.functions.expressions import pct
from failure_analytics.plans.inputs import LogTables
from failure_analytics.sources.sinks import row_counts, write_table

REPORT_SCHEMA = ", ".join(f"{c} bigint" for c in cn.REPORT_COLUMNS)


def write_clean_log(spark: SparkSession, tables: LogTables, path: str) -> tuple[DataFrame, DataFrame]:
    """Clean the raw log in one pass, write it to ``path`` and return (clean, audit).

    The audit counters are observed while the clean rows are written, so the
    raw data is read once. Both returned frames read written or collected
    results, not the raw log.
    """
    audit = Observation("cleaning_audit")
    flags = cn.report_indicators()
    tagged = (
        cn.tag_rejects(tables.raw, tables.valid_ranges)
        .withColumns(flags)
        .observe(audit, *[F.sum(c).alias(c) for c in flags])
    )
    write_table(cn.clean_from_tagged(tagged), path)
    report = spark.createDataFrame([cn.report_from_indicator_sums(audit.get)], REPORT_SCHEMA)
    return spark.read.parquet(path), report


def write_quarantine(tables: LogTables, path: str) -> str:
    """Write the rejected raw rows with their reason to ``path``."""
    return write_table(cn.quarantine_rejects(tables.raw, tables.valid_ranges), path)


def _rates(counts: DataFrame, key: str) -> DataFrame:
    """Rate table from staged ``key, Total, Failures`` counts, in key order."""
    return counts.select(key, "Total", "Failures", pct().alias("Failure_Rate_Pct")).orderBy(key)


# name -> (written once as a base table?, definition over the run)
Definition = tuple[bool, Callable[["AnalysisRun"], DataFrame]]


def _definitions() -> dict[str, Definition]:
    def clean(r):
        return r.get("clean_logs")

    return {
        "classify_failures": (True, lambda r: cl.classify_failures(cl.extract_failures(clean(r)), r.tables.taxonomy)),
        "error_summary": (False, lambda r: cl.error_summary(r.get("classify_failures"))),
        "category_summary": (False, lambda r: cl.category_summary(r.get("classify_failures"))),
        "category_share": (False, lambda r: cl.category_share(r.get("category_summary"))),
        "top_error_codes": (False, lambda r: cl.top_error_codes(r.get("error_summary"), r.top_n)),
        "rate_by_temperature": (True, lambda r: ra.rate_by_temperature(clean(r), r.tables.bin_edges)),
        "rate_by_voltage": (True, lambda r: ra.rate_by_voltage(clean(r), r.tables.bin_edges)),
        "rate_by_duration": (True, lambda r: ra.rate_by_duration(clean(r), r.tables.bin_edges)),
        "batch_counts": (True, lambda r: an.group_rates(clean(r), "Batch_ID")),
        "rate_by_batch": (False, lambda r: _rates(r.get("batch_counts"), "Batch_ID")),
        "batch_comparison": (False, lambda r: _rates(r.get("batch_counts"), "Batch_ID")),
        "rate_by_test": (True, lambda r: ra.rate_by_test(clean(r))),
        "correlation_significance": (True, lambda r: co.correlation_significance(clean(r))),
        "feature_correlations": (False, lambda r: r.get("correlation_significance").select("Feature", "Correlation", "Strength")),
        "batch_zscores": (False, lambda r: an.zscore(r.get("batch_counts"), 2.5).orderBy("Batch_ID")),
        "anomalous_batches": (False, lambda r: an.anomalous_batches(r.get("batch_zscores"))),
        "daily_failure_counts": (True, lambda r: an.daily_failure_counts(r.get("classify_failures"))),
        "spike_bands": (False, lambda r: an.spike_bands(r.get("daily_failure_counts"), 7)),
        "spike_days": (False, lambda r: an.spike_days(r.get("daily_failure_counts"), 14)),
        "device_counts": (True, lambda r: an.device_rates(clean(r), 3)),
        "device_zscores": (False, lambda r: an.zscore(r.get("device_counts"), 3.0, flag="Is_Outlier")),
        "outlier_devices": (False, lambda r: an.outlier_devices(r.get("device_zscores"))),
        "daily_rate": (True, lambda r: tr.daily_rate(clean(r))),
        "rolling_rate": (False, lambda r: tr.rolling_rate(r.get("daily_rate"), 7)),
        "rolling_7d": (False, lambda r: tr.rolling_rate(r.get("daily_rate"), 7)),
        "rolling_14d": (False, lambda r: tr.rolling_rate(r.get("daily_rate"), 14)),
        "daily_trend": (False, lambda r: tr.daily_trend(r.get("daily_rate"))),
        "weekly_rate": (True, lambda r: tr.weekly_rate(clean(r))),
        "weekly_rate_by_test": (True, lambda r: tr.weekly_rate_by_test(clean(r))),
        "failure_heatmap": (True, lambda r: db.failure_heatmap(clean(r))),
        "device_test_rates": (True, lambda r: db.device_test_rates(clean(r))),
        "rate_distribution": (False, lambda r: db.rate_distribution(r.get("device_test_rates"))),
        "rate_vs_group_mean": (False, lambda r: db.rate_vs_group_mean(r.get("rate_by_batch"))),
        "executive_summary": (True, lambda r: rp.executive_summary(clean(r))),
        "overall_rate": (False, lambda r: r.get("executive_summary").select("Overall_Failure_Rate_Pct")),
        "worst_test": (False, lambda r: rp.worst_test(r.get("rate_by_test"))),
        "temperature_correlation": (False, lambda r: rp.temperature_correlation(r.get("correlation_significance"))),
        "elevated_temperature_ranges": (
            False, lambda r: rp.elevated_temperature_ranges(r.get("rate_by_temperature"), r.get("overall_rate"))),
        "flagged_batches": (False, lambda r: rp.flagged_batches(r.get("batch_comparison"), r.get("overall_rate"))),
        "key_findings": (False, lambda r: rp.key_findings(
            r.get("worst_test"), r.get("rate_by_temperature"), r.get("overall_rate"),
            r.get("anomalous_batches"), r.get("feature_correlations"))),
    }


class AnalysisRun:
    """Computes named results of one analysis run, writing each table once.

    ``get(name)`` returns a result; base results and requested results are
    written (requested ones to the output folder, the rest to scratch) and
    read back, so every later use reads the stored table. Independent
    results are computed concurrently: each is resolved by the first thread
    that asks for it, and others wait for that result, so Spark runs the
    small jobs of unrelated tables side by side.
    """

    def __init__(self, spark: SparkSession, tables: LogTables, output_dir: str, scratch_dir: str,
                 requested: Sequence[str], top_n: int = 10, parallelism: int = 8):
        self.spark = spark
        self.tables = tables
        self.output_dir = output_dir.rstrip("/")
        self.scratch_dir = scratch_dir.rstrip("/")
        self.requested = list(requested)
        self.top_n = top_n
        self.parallelism = max(1, parallelism)
        self.definitions = _definitions()
        self._lock = threading.Lock()
        self._futures: dict[str, Future] = {}
        self._written: dict[str, str] = {}
        self._counts: dict[str, int] = {}
        self._report: DataFrame | None = None
        self._scratch_used = False

    def _path(self, name: str) -> str:
        if name in self.requested:
            return f"{self.output_dir}/{name}"
        self._scratch_used = True
        return f"{self.scratch_dir}/{name}"

    def _store(self, name: str, df: DataFrame) -> DataFrame:
        rows = Observation(f"rows_{name}")
        path = write_table(df.observe(rows, F.count(F.lit(1)).alias("n")), self._path(name))
        self._written[name] = path
        self._counts[name] = int(rows.get["n"])
        return self.spark.read.parquet(path)

    def _compute(self, name: str) -> DataFrame:
        if name == "clean_logs":
            path = self._path(name)
            clean, self._report = write_clean_log(self.spark, self.tables, path)
            self._written[name] = path
            self._counts[name] = int(self._report.first()["rows_remaining"])
            return clean
        if name == "cleaning_report":
            self.get("clean_logs")
            report = self._report
            return self._store(name, report) if name in self.requested else report
        base, build = self.definitions[name]
        df = build(self)
        return self._store(name, df) if base or name in self.requested else df

    def get(self, name: str) -> DataFrame:
        with self._lock:
            future = self._futures.get(name)
            owner = future is None
            if owner:
                future = self._futures[name] = Future()
        if not owner:
            return future.result()
        try:
            result = self._compute(name)
        except BaseException as exc:
            future.set_exception(exc)
            raise
        future.set_result(result)
        return result

    def run(self) -> list[tuple[str, int]]:
        """Write every requested table; return ``(name, rows written)`` per table.

        Row counts are observed while each table is written, so counting
        costs no extra pass over the stored tables.
        """
        with ThreadPoolExecutor(max_workers=min(self.parallelism, len(self.requested))) as pool:
            for done in [pool.submit(self.get, n) for n in self.requested]:
                done.result()
        return [(n, self._counts[n]) for n in self.requested]

    def remove_scratch(self) -> None:
        """Delete the scratch folder this run created (and nothing else)."""
        if not self._scratch_used:
            return
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(self.scratch_dir)
        fs = path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        fs.delete(path, True)


def run_job(spark: SparkSession, tables: LogTables, output_dir: str, scratch_dir: str,
            requested: Sequence[str], top_n: int = 10, parallelism: int = 8) -> DataFrame:
    """Write the ``requested`` tables; return ``Table_Name, Row_Count`` of what was written."""
    run = AnalysisRun(spark, tables, output_dir, scratch_dir, requested, top_n, parallelism)
    try:
        counts = run.run()
    finally:
        run.remove_scratch()
    return spark.createDataFrame(counts, "Table_Name string, Row_Count bigint")


ANALYZE_TABLES = (
    "clean_logs", "cleaning_report", "classify_failures", "error_summary", "category_summary",
    "category_share", "rate_by_temperature", "rate_by_voltage", "rate_by_batch", "rate_by_test",
    "rate_by_duration", "feature_correlations", "correlation_significance", "batch_zscores",
    "anomalous_batches", "spike_bands", "spike_days", "device_zscores", "outlier_devices",
    "daily_rate", "rolling_rate", "weekly_rate", "batch_comparison", "weekly_rate_by_test",
    "failure_heatmap", "device_test_rates", "rate_distribution", "daily_trend", "executive_summary",
    "worst_test", "flagged_batches", "key_findings",
)
ERROR_TABLES = ("classify_failures", "error_summary", "category_summary")
PATTERN_TABLES = (
    "rate_by_temperature", "rate_by_voltage", "rate_by_batch", "rate_by_test", "rate_by_duration",
    "correlation_significance",
)
ANOMALY_TABLES = (
    "batch_zscores", "anomalous_batches", "spike_bands", "spike_days", "device_zscores", "outlier_devices",
)
TREND_TABLES = ("daily_rate", "rolling_7d", "rolling_14d", "weekly_rate", "batch_comparison", "weekly_rate_by_test")
DASHBOARD_TABLES = (
    "failure_heatmap", "top_error_codes", "category_share", "rate_by_temperature", "rate_by_voltage",
    "rate_vs_group_mean", "daily_trend", "spike_bands", "correlation_significance", "rate_distribution",
)
REPORT_TABLES = (
    "executive_summary", "cleaning_report", "top_error_codes", "category_share", "worst_test",
    "temperature_correlation", "elevated_temperature_ranges", "anomalous_batches", "spike_days",
    "outlier_devices", "correlation_significance", "flagged_batches", "key_findings",
)


def analyze_logs(spark, tables, output_dir, scratch_dir) -> DataFrame:
    """Full re-analysis: clean the raw log and write every analysis and report table."""
    return run_job(spark, tables, output_dir, scratch_dir, ANALYZE_TABLES)


def extract_errors(spark, tables, output_dir, scratch_dir) -> DataFrame:
    """Write the classified failures and the error-code and category summaries."""
    return run_job(spark, tables, output_dir, scratch_dir, ERROR_TABLES)


def detect_patterns(spark, tables, output_dir, scratch_dir) -> DataFrame:
    """Write the failure-rate breakdowns and the reading-failure correlations."""
    return run_job(spark, tables, output_dir, scratch_dir, PATTERN_TABLES)


def detect_anomalies(spark, tables, output_dir, scratch_dir) -> DataFrame:
    """Write batch and device z-scores with their flagged rows, spike bands and spike days."""
    return run_job(spark, tables, output_dir, scratch_dir, ANOMALY_TABLES)


def analyze_trends(spark, tables, output_dir, scratch_dir) -> DataFrame:
    """Write daily and weekly rates, the 7- and 14-row rolling means and the batch comparison."""
    return run_job(spark, tables, output_dir, scratch_dir, TREND_TABLES)


def build_dashboard_tables(spark, tables, output_dir, scratch_dir) -> DataFrame:
    """Write the data behind the ten dashboard charts (top 15 error codes)."""
    return run_job(spark, tables, output_dir, scratch_dir, DASHBOARD_TABLES, top_n=15)


def build_report(spark, tables, output_dir, scratch_dir) -> DataFrame:
    """Write the sections of the engineering summary report (top 10 error codes)."""
    return run_job(spark, tables, output_dir, scratch_dir, REPORT_TABLES, top_n=10)


def write_tables(spark: SparkSession, tables: LogTables, output_dir: str) -> DataFrame:
    """Write the clean log and the cleaning audit as Parquet and as headered CSV folders.

    Returns ``Table_Name, Format, Row_Count`` per written folder, counted
    from what was stored.
    """
    out = output_dir.rstrip("/")
    clean, report = write_clean_log(spark, tables, f"{out}/parquet/clean_logs")
    write_table(report, f"{out}/parquet/cleaning_report")
    write_table(clean, f"{out}/csv/clean_logs", "csv")
    write_table(report, f"{out}/csv/cleaning_report", "csv")
    return row_counts(
        spark,
        [
            ("clean_logs", "parquet", f"{out}/parquet/clean_logs"),
            ("clean_logs", "csv", f"{out}/csv/clean_logs"),
            ("cleaning_report", "parquet", f"{out}/parquet/cleaning_report"),
            ("cleaning_report", "csv", f"{out}/csv/cleaning_report"),
        ],
        with_format=True,
    )


def clean_logs_job(spark: SparkSession, tables: LogTables, output_dir: str) -> DataFrame:
    """Write the clean log and its audit; return the stored clean log."""
    out = output_dir.rstrip("/")
    clean, report = write_clean_log(spark, tables, f"{out}/clean_logs")
    write_table(report, f"{out}/cleaning_report")
    return clean


def quarantine_job(spark: SparkSession, tables: LogTables, output_dir: str) -> DataFrame:
    """Write the quarantine table of rejected raw rows; return the stored table."""
    path = write_quarantine(tables, f"{output_dir.rstrip('/')}/quarantine_rejects")
    return spark.read.parquet(path)


def deduplicate_job(tables: LogTables, output_dir: str) -> DataFrame:
    """Write the clean log without repeated uploads; return the stored table."""
    path = write_table(ru.deduplicate_logs(tables.clean), f"{output_dir.rstrip('/')}/deduplicate_logs")
    return tables.raw.sparkSession.read.parquet(path)


def repair_ids_job(tables: LogTables, output_dir: str) -> DataFrame:
    """Write the clean log with repaired device and batch IDs; return the stored table.

    Runs that have a batch need no other run, so they are written as they are
    cleaned. The few without one are added after that, with the batches of the
    stored runs: the log as a whole is cleaned once and never shuffled.
    """
    path = f"{output_dir.rstrip('/')}/repair_ids"
    spark = tables.raw.sparkSession
    logged = tables.clean.where(F.col("Batch_ID").isNotNull())
    missing = tables.clean.where(F.col("Batch_ID").isNull())
    write_table(repairs.repair_ids(logged, repairs.device_batches(logged.limit(0))), path)
    ids = spark.read.parquet(path).select(*cn.CLEAN_COLUMNS).unionByName(missing)
    repairs.repair_ids(missing, repairs.device_batches(ids)).write.mode("append").parquet(path)
    return spark.read.parquet(path)
