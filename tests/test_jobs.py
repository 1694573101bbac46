"""Batch jobs write every table once per run, replace earlier output and fail cleanly."""

from __future__ import annotations

import glob
import os
import shutil
import tempfile

import pytest

from failure_analytics.plans import jobs
from failure_analytics.plans.inputs import LogTables
from failure_analytics.sources.sinks import read_table
from tests.conftest import data_folder


def _counts(df):
    return {r["Table_Name"]: r["Row_Count"] for r in df.collect()}


def test_analyze_logs_writes_every_table_and_reruns_cleanly(spark):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    scratch = os.path.join(out, "scratch")
    tables = LogTables.from_folder(spark, data_folder("sf0.001"))
    first = _counts(jobs.analyze_logs(spark, tables, f"{out}/tables", scratch))
    assert list(first) == list(jobs.ANALYZE_TABLES)
    for name, n in first.items():
        assert spark.read.parquet(f"{out}/tables/{name}").count() == n, name
    second = _counts(jobs.analyze_logs(spark, tables, f"{out}/tables", scratch))
    assert second == first
    assert not os.path.exists(scratch)


def test_missing_log_fails_before_writing(spark):
    src = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name in ("error_taxonomy", "valid_ranges", "bin_edges"):
        shutil.copy(os.path.join(data_folder("sf0.001"), f"{name}.parquet"), src)
    out = os.path.join(src, "out")
    with pytest.raises(Exception):
        jobs.analyze_logs(spark, LogTables.from_folder(spark, src), out, os.path.join(src, "scratch"))
    assert not os.path.exists(out)


def test_write_tables_round_trip(spark):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    tables = LogTables.from_folder(spark, data_folder("odd"))
    counts = {(r[0], r[1]): r[2] for r in jobs.write_tables(spark, tables, out).collect()}
    clean = spark.read.parquet(f"{out}/parquet/clean_logs")
    assert counts[("clean_logs", "parquet")] == counts[("clean_logs", "csv")] == clean.count()
    assert counts[("cleaning_report", "csv")] == 1
    back = read_table(spark, f"{out}/csv/clean_logs", "csv", schema=clean.schema)
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, clean.collect()), key=repr)
    text = "".join(open(p).read() for p in glob.glob(f"{out}/csv/clean_logs/*.csv"))
    assert text.startswith("Timestamp,Device_ID,Batch_ID")
    assert ',"",' in text
    assert ",," in text or text.count("\n,") > 0


@pytest.mark.parametrize("data", ["odd", "sf0.001"])
def test_observed_audit_equals_the_audit_query(spark, data):
    from failure_analytics import operators as op

    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    tables = LogTables.from_folder(spark, data_folder(data))
    jobs.clean_logs_job(spark, tables, out)
    written = [tuple(r) for r in spark.read.parquet(f"{out}/cleaning_report").collect()]
    assert written == [tuple(r) for r in op.cleaning_report(tables.raw, tables.valid_ranges).collect()]
