"""Sources (raw log and rule tables) and sinks (table folders)."""

from failure_analytics.sources.logs import (
    DEFAULT_BIN_EDGES,
    DEFAULT_TAXONOMY,
    DEFAULT_VALID_RANGES,
    LOG_COLUMNS,
    RAW_SCHEMA,
    READINGS,
    UNKNOWN_CATEGORY,
    default_bin_edges,
    default_taxonomy,
    default_valid_ranges,
    read_bin_edges,
    read_logs,
    read_taxonomy,
    read_valid_ranges,
    select_log_columns,
)
from failure_analytics.sources.sinks import CSV_READ_OPTIONS, CSV_WRITE_OPTIONS, read_table, row_counts, write_table

__all__ = [
    "CSV_READ_OPTIONS",
    "CSV_WRITE_OPTIONS",
    "DEFAULT_BIN_EDGES",
    "DEFAULT_TAXONOMY",
    "DEFAULT_VALID_RANGES",
    "LOG_COLUMNS",
    "RAW_SCHEMA",
    "READINGS",
    "UNKNOWN_CATEGORY",
    "default_bin_edges",
    "default_taxonomy",
    "default_valid_ranges",
    "read_bin_edges",
    "read_logs",
    "read_table",
    "read_taxonomy",
    "read_valid_ranges",
    "row_counts",
    "select_log_columns",
    "write_table",
]
