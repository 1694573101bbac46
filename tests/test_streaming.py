"""Streams end equal to the batch results, across restarts and replayed micro-batches."""

from __future__ import annotations

import os
import tempfile
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from failure_analytics import operators as op
from failure_analytics import streaming as st
from failure_analytics.plans import queries
from failure_analytics.sources.logs import read_logs
from tests.conftest import data_folder, raw_rows


def _split_source(n_parts: int) -> tuple[str, list]:
    """Copy of the sample log split into parts; returns (empty folder, parts to add)."""
    table = pq.read_table(os.path.join(data_folder("sf0.001"), "test_logs.parquet"))
    size = -(-table.num_rows // n_parts)
    parts = [table.slice(i * size, size) for i in range(n_parts)]
    return tempfile.mkdtemp(prefix="run-", dir="/tmp"), parts


def _add(folder: str, parts, start: int) -> None:
    for i, part in enumerate(parts):
        pq.write_table(part, os.path.join(folder, f"part-{start + i:03d}.parquet"))


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_clean_stream_survives_restart_and_replay(spark):
    src, parts = _split_source(4)
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    ckpt = os.path.join(out, "checkpoint")

    def run():
        st.stream_clean_logs(spark, src, None, f"{out}/clean", f"{out}/rejects", ckpt, max_files_per_trigger=1)

    _add(src, parts[:2], 0)
    run()
    _add(src, parts[2:], 2)
    run()
    # Forget that the last micro-batch was committed: the restart replays it.
    commits = os.path.join(ckpt, "commits")
    last = max(os.listdir(commits), key=lambda n: int(n) if n.isdigit() else -1)
    os.remove(os.path.join(commits, last))
    crc = os.path.join(commits, f".{last}.crc")
    if os.path.exists(crc):
        os.remove(crc)
    run()

    raw = read_logs(spark, src)
    expected = op.clean_logs(raw)
    got = st.read_appended(spark, f"{out}/clean", "x int")
    assert got.columns == expected.columns
    assert _rows(got) == _rows(expected)
    rejects = st.read_appended(spark, f"{out}/rejects", "x int")
    assert rejects.count() + got.count() == raw.count()


def test_running_aggregates_match_batch_results(spark):
    src, parts = _split_source(3)
    _add(src, parts, 0)
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    raw = read_logs(spark, src)
    clean = op.clean_logs(raw)

    st.stream_batch_zscores(spark, src, None, f"{out}/batch", f"{out}/c1", max_files_per_trigger=1)
    assert _rows(spark.read.parquet(f"{out}/batch")) == _rows(op.batch_zscores(clean))

    st.stream_cleaning_report(spark, src, None, f"{out}/report", f"{out}/c2", max_files_per_trigger=1)
    assert _rows(spark.read.parquet(f"{out}/report")) == _rows(op.cleaning_report(raw))

    st.stream_spike_days(spark, src, None, f"{out}/spikes", f"{out}/c3", max_files_per_trigger=1)
    assert _rows(spark.read.parquet(f"{out}/spikes")) == _rows(op.spike_days(op.daily_failure_counts(clean), 14))

    st.stream_daily_rate(spark, src, None, f"{out}/daily", f"{out}/c4", max_files_per_trigger=1)
    assert _rows(spark.read.parquet(f"{out}/daily")) == _rows(op.daily_rate(clean))


def test_weekly_rate_stream_stays_current_across_restarts(spark):
    src, parts = _split_source(2)
    _add(src, parts[:1], 0)
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    st.stream_weekly_rate(spark, src, None, f"{out}/weekly", f"{out}/c", max_files_per_trigger=1)
    assert _rows(spark.read.parquet(f"{out}/weekly")) == _rows(op.weekly_rate(op.clean_logs(read_logs(spark, src))))
    _add(src, parts[1:], 1)
    st.stream_weekly_rate(spark, src, None, f"{out}/weekly", f"{out}/c", max_files_per_trigger=1)
    assert _rows(spark.read.parquet(f"{out}/weekly")) == _rows(op.weekly_rate(op.clean_logs(read_logs(spark, src))))


def test_classified_failure_stream(spark):
    src, parts = _split_source(2)
    _add(src, parts, 0)
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    st.stream_classified_failures(spark, src, None, None, f"{out}/failures", f"{out}/c", max_files_per_trigger=1)
    expected = op.classify_failures(op.extract_failures(op.clean_logs(read_logs(spark, src))))
    assert _rows(st.read_appended(spark, f"{out}/failures", "x int")) == _rows(expected)


def test_files_that_arrive_late_with_an_old_date_are_read(spark):
    src, parts = _split_source(2)
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for i, part in enumerate(parts):
        _add(src, [part], i)
        if i:
            old = os.path.getmtime(os.path.join(src, "part-000.parquet")) - 10 * 86400
            os.utime(os.path.join(src, f"part-{i:03d}.parquet"), (old, old))
        st.stream_clean_logs(spark, src, None, f"{out}/clean", f"{out}/rejects", f"{out}/checkpoint")
    assert st.read_appended(spark, f"{out}/clean", "x int").count() == op.clean_logs(read_logs(spark, src)).count()


def test_a_file_without_a_required_column_is_an_error(spark):
    src, parts = _split_source(1)
    _add(src, [parts[0].drop_columns(["Voltage"])], 0)
    with pytest.raises(ValueError, match="Voltage"):
        st.stream_raw_logs(spark, src)


def test_a_registered_stream_resumes(spark):
    src, parts = _split_source(2)
    os.mkdir(os.path.join(src, "test_logs.parquet"))
    for i, part in enumerate(parts):
        _add(os.path.join(src, "test_logs.parquet"), [part], i)
        got = queries.stream_clean_logs(spark, src)
    assert _rows(got) == _rows(queries.clean_logs(spark, src))


def test_a_replaced_file_is_an_error(spark):
    src, parts = _split_source(3)
    _add(src, parts[:2], 0)
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    run = lambda: st.stream_cleaning_report(spark, src, None, f"{out}/report", f"{out}/checkpoint")
    run()
    _add(src, parts[2:], 2)
    run()
    _add(src, parts[1:2], 0)
    os.utime(os.path.join(src, "part-000.parquet"), (1, 1))
    with pytest.raises(ValueError, match="part-000.parquet was replaced"):
        run()


def test_clean_stream_does_not_hold_the_rows_of_a_batch(spark, tmp_path, monkeypatch):
    plans = []
    write = DataFrameWriter.parquet

    def record(self, path, *args, **kwargs):
        plans.append(self._df._jdf.queryExecution().executedPlan().toString())
        return write(self, path, *args, **kwargs)

    source = str(tmp_path / "log")
    raw_rows(spark, [{}, {"Result": "?"}]).write.parquet(source)
    monkeypatch.setattr(DataFrameWriter, "parquet", record)
    st.stream_clean_logs(spark, source, None, f"{tmp_path}/clean", f"{tmp_path}/rejects", f"{tmp_path}/checkpoint")
    assert len(plans) == 2 and not any("InMemoryTableScan" in plan for plan in plans)
    assert [spark.read.parquet(f"{tmp_path}/{name}").count() for name in ("clean", "rejects")] == [1, 1]
