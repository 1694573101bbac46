"""Streaming cleaning, classification and running aggregates over the raw log."""

from failure_analytics.streaming.deduplicate import read_deduplicated, stream_deduplicate_logs
from failure_analytics.streaming.jobs import (
    BATCH_COLUMN,
    read_appended,
    stream_batch_zscores,
    stream_classified_failures,
    stream_clean_logs,
    stream_cleaning_report,
    stream_daily_failure_counts,
    stream_daily_rate,
    stream_device_zscores,
    stream_raw_logs,
    stream_spike_days,
    stream_weekly_rate,
)

__all__ = [
    "BATCH_COLUMN",
    "read_appended",
    "read_deduplicated",
    "stream_batch_zscores",
    "stream_classified_failures",
    "stream_clean_logs",
    "stream_cleaning_report",
    "stream_daily_failure_counts",
    "stream_daily_rate",
    "stream_deduplicate_logs",
    "stream_device_zscores",
    "stream_raw_logs",
    "stream_spike_days",
    "stream_weekly_rate",
]
