"""One entry point per analysis query, each taking ``(spark, folder)``.

``folder`` holds the input tables as ``<name>.parquet``: ``test_logs`` and
the rule tables ``error_taxonomy``, ``valid_ranges`` and ``bin_edges``. Plain
queries return a lazy DataFrame over those tables. Job queries write their
tables below the session's output root (see
:func:`failure_analytics.plans.inputs.output_root`) and return what was
stored; streaming queries run their stream over the whole log before
returning the published table.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession

from failure_analytics import operators as op
from failure_analytics import streaming as streams
from failure_analytics.operators import change_points, classify, hotspots, rates, trends
from failure_analytics.operators import retests as retests_op
from failure_analytics.operators.cleaning import CLEAN_SCHEMA
from failure_analytics.plans import jobs, log_store
from failure_analytics.plans.inputs import LogTables, job_folder, run_folder, scratch_folder, table_path


def _tables(spark: SparkSession, folder: str) -> LogTables:
    return LogTables.from_folder(spark, folder)


def _clean(spark: SparkSession, folder: str) -> DataFrame:
    return _tables(spark, folder).clean


def _clean_with_retests(spark: SparkSession, folder: str) -> DataFrame:
    """The clean log together with that of the retest stations."""
    return _clean(spark, folder).unionByName(LogTables.from_folder(spark, folder, "retest_logs").clean)


def _classified(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return op.classify_failures(op.extract_failures(t.clean), t.taxonomy)


# Sources and cleaning steps -------------------------------------------------


def read_logs(spark: SparkSession, folder: str) -> DataFrame:
    """The raw log as text, NA tokens as NULL."""
    return _tables(spark, folder).raw


def preview_logs(spark: SparkSession, folder: str) -> DataFrame:
    """The first ten clean rows in time order."""
    return op.preview_logs(_clean(spark, folder), 10)


def coerce_numeric(spark: SparkSession, folder: str) -> DataFrame:
    """Raw rows with the four readings as doubles."""
    return op.coerce_numeric(_tables(spark, folder).raw)


def drop_missing(spark: SparkSession, folder: str) -> DataFrame:
    """Raw rows whose four readings all parse."""
    return op.drop_missing(op.coerce_numeric(_tables(spark, folder).raw))


def filter_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Rows with all readings present and within their valid ranges."""
    t = _tables(spark, folder)
    return op.filter_ranges(op.drop_missing(op.coerce_numeric(t.raw)), t.valid_ranges)


def parse_timestamps(spark: SparkSession, folder: str) -> DataFrame:
    """Range-checked rows with a valid timestamp, parsed."""
    t = _tables(spark, folder)
    return op.parse_timestamps(op.filter_ranges(op.drop_missing(op.coerce_numeric(t.raw)), t.valid_ranges))


def normalize_result(spark: SparkSession, folder: str) -> DataFrame:
    """Rows past the timestamp check whose result normalises to PASS or FAIL."""
    t = _tables(spark, folder)
    staged = op.parse_timestamps(op.filter_ranges(op.drop_missing(op.coerce_numeric(t.raw)), t.valid_ranges))
    return op.normalize_result(staged)


def fill_error_code(spark: SparkSession, folder: str) -> DataFrame:
    """Raw rows with a missing error code replaced by the empty string."""
    return op.fill_error_code(_tables(spark, folder).raw)


def sort_by_time(spark: SparkSession, folder: str) -> DataFrame:
    """The clean log in time order."""
    return op.sort_by_time(_clean(spark, folder))


def cleaning_report(spark: SparkSession, folder: str) -> DataFrame:
    """The one-row cleaning audit."""
    t = _tables(spark, folder)
    return op.cleaning_report(t.raw, t.valid_ranges)


def clean_logs(spark: SparkSession, folder: str) -> DataFrame:
    """Clean the raw log, write it with its audit, and return the stored clean log."""
    return jobs.clean_logs_job(spark, _tables(spark, folder), run_folder(spark, "clean_logs", folder))


def deduplicate_logs(spark: SparkSession, folder: str) -> DataFrame:
    """Write the clean log with one row per run, however often it was uploaded, and return it."""
    return jobs.deduplicate_job(_tables(spark, folder), run_folder(spark, "deduplicate_logs", folder))


def repair_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Write the clean log with misspelt device IDs and missing batch IDs repaired, and return it."""
    return jobs.repair_ids_job(_tables(spark, folder), run_folder(spark, "repair_ids", folder))


def load_log_delivery(spark: SparkSession, folder: str) -> DataFrame:
    """Load the log and then that of the retest stations into one store; return its daily failure rates."""
    store = run_folder(spark, "load_log_delivery", folder)
    for delivery in ("test_logs", "retest_logs"):
        log_store.load_delivery(LogTables.from_folder(spark, folder, delivery).clean, store)
    return log_store.daily_rates(spark, store)


def quarantine_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Write the quarantine table of rejected raw rows and return it."""
    return jobs.quarantine_job(spark, _tables(spark, folder), run_folder(spark, "quarantine_rejects", folder))


def quarantine_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected raw rows per reject reason and batch."""
    t = _tables(spark, folder)
    return op.reject_summary(op.quarantine_rejects(t.raw, t.valid_ranges))


def write_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Write the clean log and audit as Parquet and CSV; return the stored row counts."""
    return jobs.write_tables(spark, _tables(spark, folder), run_folder(spark, "write_tables", folder))


# Failures -------------------------------------------------------------------


def extract_failures(spark: SparkSession, folder: str) -> DataFrame:
    """The failed clean rows."""
    return op.extract_failures(_clean(spark, folder))


def error_code_weekly_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Failures per error code and ISO week, to see which codes are rising."""
    return trends.error_code_weekly_counts(op.extract_failures(_clean(spark, folder)))


def retest_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """How often a failed run is followed by a pass of the same device and test, over both logs."""
    return retests_op.retest_outcomes(_clean_with_retests(spark, folder))


def unmatched_error_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Logged codes that the taxonomy misses, each with the known code it most likely means."""
    return classify.unmatched_error_codes(op.extract_failures(_clean(spark, folder)), _tables(spark, folder).taxonomy)


def classify_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Failures with their taxonomy category."""
    return _classified(spark, folder)


def error_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Failures per error code, test and category with mean conditions."""
    return op.error_summary(_classified(spark, folder))


def category_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Failures per category with distinct codes and mean conditions."""
    return op.category_summary(_classified(spark, folder))


def top_error_codes(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most frequent error-code and test groups."""
    return op.top_error_codes(op.error_summary(_classified(spark, folder)), 10)


def category_share(spark: SparkSession, folder: str) -> DataFrame:
    """Each category's share of all failures."""
    return op.category_share(op.category_summary(_classified(spark, folder)))


# Rates and correlations -----------------------------------------------------


def failure_rate_by(spark: SparkSession, folder: str) -> DataFrame:
    """The general binned breakdown applied to Frequency."""
    return op.rate_by_frequency(_clean(spark, folder))


def rate_by_temperature(spark: SparkSession, folder: str) -> DataFrame:
    """Failure rate per temperature bin."""
    t = _tables(spark, folder)
    return op.rate_by_temperature(t.clean, t.bin_edges)


def rate_by_voltage(spark: SparkSession, folder: str) -> DataFrame:
    """Failure rate per voltage bin."""
    t = _tables(spark, folder)
    return op.rate_by_voltage(t.clean, t.bin_edges)


def rate_by_duration(spark: SparkSession, folder: str) -> DataFrame:
    """Failure rate per execution-time bin."""
    t = _tables(spark, folder)
    return op.rate_by_duration(t.clean, t.bin_edges)


def rate_by_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Failure rate per batch."""
    return op.rate_by_batch(_clean(spark, folder))


def rate_by_test(spark: SparkSession, folder: str) -> DataFrame:
    """Failure rate per test type."""
    return op.rate_by_test(_clean(spark, folder))


def feature_correlations(spark: SparkSession, folder: str) -> DataFrame:
    """Reading-failure correlations with a strength grade."""
    return op.feature_correlations(_clean(spark, folder))


def correlation_significance(spark: SparkSession, folder: str) -> DataFrame:
    """Reading-failure correlations with p-values."""
    return op.correlation_significance(_clean(spark, folder))


def condition_failure_model(spark: SparkSession, folder: str) -> DataFrame:
    """Logistic-regression coefficients of failure on the four readings."""
    return op.condition_failure_model(_clean(spark, folder))


def adjusted_batch_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Failure rate per batch, adjusted for the tests and conditions it ran under."""
    t = _tables(spark, folder)
    return hotspots.adjusted_batch_rates(t.clean, t.bin_edges)


def failure_hotspots(spark: SparkSession, folder: str) -> DataFrame:
    """Combinations of batch, test, temperature and voltage that fail far more often than the rest."""
    t = _tables(spark, folder)
    return hotspots.failure_hotspots(t.clean, t.bin_edges)


# Anomalies ------------------------------------------------------------------


def zscore(spark: SparkSession, folder: str) -> DataFrame:
    """Failure-rate z-scores of the test types, threshold 2.5."""
    return op.test_zscores(_clean(spark, folder), 2.5)


def batch_zscores(spark: SparkSession, folder: str) -> DataFrame:
    """Failure-rate z-scores of the batches, threshold 2.5."""
    return op.batch_zscores(_clean(spark, folder), 2.5)


def batch_test_zscores(spark: SparkSession, folder: str) -> DataFrame:
    """Z-scores of each batch's failure rate among the batches of the same test, threshold 2.5."""
    return op.batch_test_zscores(_clean(spark, folder), 2.5)


def anomalous_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Batches flagged by z-score."""
    return op.anomalous_batches(op.batch_zscores(_clean(spark, folder), 2.5))


def daily_failure_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Failures per calendar day, gaps as zero."""
    return op.daily_failure_counts(_clean(spark, folder))


def category_daily_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Failures per calendar day and failure category."""
    return op.category_daily_counts(_classified(spark, folder))


def spike_bands(spark: SparkSession, folder: str) -> DataFrame:
    """Daily failures with the 7-day trailing band."""
    return op.spike_bands(op.daily_failure_counts(_clean(spark, folder)), 7)


def spike_days(spark: SparkSession, folder: str) -> DataFrame:
    """Days spiking above the 14-day trailing band."""
    return op.spike_days(op.daily_failure_counts(_clean(spark, folder)), 14)


def device_zscores(spark: SparkSession, folder: str) -> DataFrame:
    """Failure-rate z-scores of devices tested at least three times, threshold 3.0."""
    return op.device_zscores(_clean(spark, folder), 3.0)


def outlier_devices(spark: SparkSession, folder: str) -> DataFrame:
    """Outlier devices, worst first."""
    return op.outlier_devices(op.device_zscores(_clean(spark, folder), 3.0))


def top_outlier_devices(spark: SparkSession, folder: str) -> DataFrame:
    """The ten worst outlier devices."""
    return op.top_outlier_devices(op.outlier_devices(op.device_zscores(_clean(spark, folder), 3.0)), 10)


# Trends ---------------------------------------------------------------------


def daily_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Failure rate per observed day."""
    return op.daily_rate(_clean(spark, folder))


def rolling_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Trailing 7-row mean of the daily rate."""
    return op.rolling_rate(op.daily_rate(_clean(spark, folder)), 7)


def weekly_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Failure rate per ISO year and week."""
    return op.weekly_rate(_clean(spark, folder))


def batch_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Batch rates in Batch_ID order."""
    return op.batch_comparison(_clean(spark, folder))


def weekly_rate_by_test(spark: SparkSession, folder: str) -> DataFrame:
    """Failure rate per test and ISO week number, years merged."""
    return op.weekly_rate_by_test(_clean(spark, folder))


def weekly_rate_by_test_year(spark: SparkSession, folder: str) -> DataFrame:
    """Failure rate per test, ISO year and week."""
    return op.weekly_rate_by_test(_clean(spark, folder), by_year=True)


def rising_failure_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Whether the weekly failure rate is rising, per test and for the whole log."""
    return trends.rising_failure_rates(_clean(spark, folder))


def rate_change_points(spark: SparkSession, folder: str) -> DataFrame:
    """Periods between the days on which the failure rate shifted, per test and for the whole log."""
    return change_points.rate_change_points(_clean(spark, folder))


def daily_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Daily rate with its 7- and 14-row rolling means."""
    return op.daily_trend(op.daily_rate(_clean(spark, folder)))


# Dashboard ------------------------------------------------------------------


def failure_heatmap(spark: SparkSession, folder: str) -> DataFrame:
    """Failure percentage per test and batch."""
    return op.failure_heatmap(_clean(spark, folder))


def failure_heatmap_wide(spark: SparkSession, folder: str) -> DataFrame:
    """The heatmap pivoted to one column per batch."""
    return op.failure_heatmap_wide(op.failure_heatmap(_clean(spark, folder)))


def device_test_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Failure percentage per device and test."""
    return op.device_test_rates(_clean(spark, folder))


def rate_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Box statistics of per-device rates per test, exact quartiles."""
    return op.rate_distribution(op.device_test_rates(_clean(spark, folder)))


def approx_rate_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Box statistics of per-device rates per test, approximate quartiles."""
    return op.approx_rate_distribution(op.device_test_rates(_clean(spark, folder)))


def rate_vs_group_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Batch rates against the mean batch rate."""
    return op.rate_vs_group_mean(op.rate_by_batch(_clean(spark, folder)))


def temperature_rate_vs_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Temperature-bin rates against their mean."""
    t = _tables(spark, folder)
    return op.temperature_rate_vs_mean(op.rate_by_temperature(t.clean, t.bin_edges))


# Report ---------------------------------------------------------------------


def executive_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Headline figures of the clean log."""
    return op.executive_summary(_clean(spark, folder))


def approx_executive_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Headline figures with approximate distinct counts."""
    return op.approx_executive_summary(_clean(spark, folder))


def worst_test(spark: SparkSession, folder: str) -> DataFrame:
    """The test type with the highest failure rate."""
    return op.worst_test(op.rate_by_test(_clean(spark, folder)))


def temperature_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """The Temperature row of the correlation table."""
    return op.temperature_correlation(op.correlation_significance(_clean(spark, folder)))


def elevated_temperature_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Temperature bins above 1.5 times the overall rate."""
    t = _tables(spark, folder)
    return op.elevated_temperature_ranges(*rates.temperature_and_overall_rates(t.clean, t.bin_edges))


def flagged_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Batch comparison flagged at twice the overall rate."""
    return op.flagged_batches(*rates.batch_and_overall_rates(_clean(spark, folder)))


def key_findings(spark: SparkSession, folder: str) -> DataFrame:
    """The four rule-based report findings."""
    t = _tables(spark, folder)
    clean = t.clean
    return op.key_findings(
        op.worst_test(op.rate_by_test(clean)),
        *rates.temperature_and_overall_rates(clean, t.bin_edges),
        op.anomalous_batches(op.batch_zscores(clean, 2.5)),
        op.feature_correlations(clean),
    )


# Jobs -----------------------------------------------------------------------


def _job(job, name: str, spark: SparkSession, folder: str) -> DataFrame:
    return job(spark, _tables(spark, folder), run_folder(spark, name, folder), scratch_folder(spark, name))


def analyze_logs(spark: SparkSession, folder: str) -> DataFrame:
    """Run the full analysis and write every result table."""
    return _job(jobs.analyze_logs, "analyze_logs", spark, folder)


def analyze_csv_logs(spark: SparkSession, log_path: str, folder: str) -> DataFrame:
    """Run the full analysis on a log delivered as headered CSV files, with the rule tables in ``folder``."""
    tables = LogTables.from_csv(spark, log_path, folder)
    return jobs.analyze_logs(spark, tables, run_folder(spark, "analyze_csv_logs", log_path), scratch_folder(spark, "analyze_csv_logs"))


def extract_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Write the classified failures and their summaries."""
    return _job(jobs.extract_errors, "extract_errors", spark, folder)


def detect_patterns(spark: SparkSession, folder: str) -> DataFrame:
    """Write the rate breakdowns and correlations."""
    return _job(jobs.detect_patterns, "detect_patterns", spark, folder)


def detect_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Write the anomaly tables."""
    return _job(jobs.detect_anomalies, "detect_anomalies", spark, folder)


def analyze_trends(spark: SparkSession, folder: str) -> DataFrame:
    """Write the trend tables."""
    return _job(jobs.analyze_trends, "analyze_trends", spark, folder)


def build_dashboard_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Write the dashboard chart tables."""
    return _job(jobs.build_dashboard_tables, "build_dashboard_tables", spark, folder)


def build_report(spark: SparkSession, folder: str) -> DataFrame:
    """Write the report tables."""
    return _job(jobs.build_report, "build_report", spark, folder)


# Streams --------------------------------------------------------------------
#
# Each call runs its stream over the files that have arrived in the folder's log
# since the last call, then returns the published table. The checkpoint lies
# beside the output, so that both are kept or lost together.


def _stream_paths(spark: SparkSession, name: str, folder: str) -> tuple[str, str]:
    out = job_folder(spark, name, folder)
    return out, f"{out}/_checkpoint"


def stream_clean_logs(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the log into the clean-log and quarantine tables; return the clean-log table."""
    t = _tables(spark, folder)
    out, ckpt = _stream_paths(spark, "stream_clean_logs", folder)
    streams.stream_clean_logs(spark, table_path(folder, "test_logs"), t.valid_ranges,
                              f"{out}/clean_logs", f"{out}/quarantine_rejects", ckpt)
    return streams.read_appended(spark, f"{out}/clean_logs", CLEAN_SCHEMA)


def stream_classified_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the log, classify failures and return the appended failures table."""
    t = _tables(spark, folder)
    out, ckpt = _stream_paths(spark, "stream_classified_failures", folder)
    streams.stream_classified_failures(spark, table_path(folder, "test_logs"), t.valid_ranges, t.taxonomy,
                                       f"{out}/classify_failures", ckpt)
    return streams.read_appended(spark, f"{out}/classify_failures", CLEAN_SCHEMA + ", Failure_Category string")


def _stream_table(job, name: str, spark: SparkSession, folder: str, **kwargs) -> DataFrame:
    t = _tables(spark, folder)
    out, ckpt = _stream_paths(spark, name, folder)
    job(spark, table_path(folder, "test_logs"), t.valid_ranges, f"{out}/{name}", ckpt, **kwargs)
    return spark.read.parquet(f"{out}/{name}")


def stream_cleaning_report(spark: SparkSession, folder: str) -> DataFrame:
    """Running cleaning audit of the streamed log."""
    return _stream_table(streams.stream_cleaning_report, "stream_cleaning_report", spark, folder)


def stream_daily_failure_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Running per-day failure counts of the streamed log."""
    return _stream_table(streams.stream_daily_failure_counts, "stream_daily_failure_counts", spark, folder)


def stream_daily_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Running daily failure rate of the streamed log."""
    return _stream_table(streams.stream_daily_rate, "stream_daily_rate", spark, folder)


def stream_weekly_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Running ISO-week failure rate of the streamed log."""
    return _stream_table(streams.stream_weekly_rate, "stream_weekly_rate", spark, folder)


def stream_batch_zscores(spark: SparkSession, folder: str) -> DataFrame:
    """Running batch z-scores of the streamed log."""
    return _stream_table(streams.stream_batch_zscores, "stream_batch_zscores", spark, folder)


def stream_device_zscores(spark: SparkSession, folder: str) -> DataFrame:
    """Running device z-scores of the streamed log."""
    return _stream_table(streams.stream_device_zscores, "stream_device_zscores", spark, folder)


def stream_spike_days(spark: SparkSession, folder: str) -> DataFrame:
    """Running 14-day spike days of the streamed log."""
    return _stream_table(streams.stream_spike_days, "stream_spike_days", spark, folder)


def stream_deduplicate_logs(spark: SparkSession, folder: str) -> DataFrame:
    """The streamed clean log with one row per run, however late a repeated upload arrives."""
    t = _tables(spark, folder)
    out, ckpt = _stream_paths(spark, "stream_deduplicate_logs", folder)
    streams.stream_deduplicate_logs(spark, table_path(folder, "test_logs"), t.valid_ranges, f"{out}/clean_logs", ckpt)
    return streams.read_deduplicated(spark, f"{out}/clean_logs")
