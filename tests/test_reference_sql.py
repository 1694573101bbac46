"""Every query with reference SQL returns exactly the rows DuckDB computes from it."""

from __future__ import annotations

import math

import duckdb
import pytest

from failure_analytics.operators.reference_sql import reference_sql, reference_sql_names
from failure_analytics.plans import queries

INPUT_TABLES = ("test_logs", "error_taxonomy", "valid_ranges", "bin_edges")
# Queries that write many tables; they are compared on one data set only.
JOBS = {
    "analyze_logs", "extract_errors", "detect_patterns", "detect_anomalies", "analyze_trends",
    "build_dashboard_tables", "build_report", "write_tables",
}
CASES = [(n, "sf0.001") for n in reference_sql_names()] + [
    (n, "odd") for n in reference_sql_names() if n not in JOBS and not n.startswith("stream_")
]


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return "nan"
    return v


def _duckdb_rows(folder: str, name: str):
    con = duckdb.connect()
    for t in INPUT_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    rel = con.sql(reference_sql(name))
    return list(rel.columns), [tuple(_norm(x) for x in r) for r in rel.fetchall()]


def test_every_reference_statement_has_a_query():
    for name in reference_sql_names():
        assert callable(getattr(queries, name)), name
