"""Physical plans stay on the JVM, prune columns and never gather groups in one partition."""

from __future__ import annotations

import re

from failure_analytics.plans import jobs, queries
from tests.conftest import data_folder

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_evaluation_in_any_query_plan(spark):
    folder = data_folder("sf0.001")
    for name in ("sort_by_time", "rate_by_temperature", "device_zscores", "spike_days", "correlation_significance",
                 "rate_distribution", "key_findings", "executive_summary", "error_summary", "daily_trend"):
        plan = _plan(getattr(queries, name)(spark, folder))
        assert not any(node in plan for node in PYTHON_NODES), name


def test_device_scores_use_no_window(spark):
    plan = _plan(queries.device_zscores(spark, data_folder("sf0.001")))
    assert "Window" not in plan
    assert "BroadcastNestedLoopJoin" in plan or "BroadcastExchange" in plan


def test_scans_read_only_needed_columns(spark):
    plan = _plan(queries.rate_by_batch(spark, data_folder("sf0.001")))
    schemas = re.findall(r"struct<([^>]*)>", plan)
    log_scans = [s for s in schemas if "Batch_ID" in s]
    assert log_scans, plan
    for s in log_scans:
        assert "Device_ID" not in s and "Test_Name" not in s and "Error_Code" not in s


def test_results_do_not_depend_on_partitioning(spark):
    folder = data_folder("sf0.001")
    base = sorted(map(tuple, queries.device_zscores(spark, folder).collect()))
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        assert sorted(map(tuple, queries.device_zscores(spark, folder).collect())) == base
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")


def test_built_in_bounds_parse_each_value_once(spark):
    from failure_analytics import operators as op
    from failure_analytics.sources.logs import read_logs, read_valid_ranges

    folder = data_folder("sf0.001")
    raw = read_logs(spark, f"{folder}/test_logs.parquet")
    with_table = _plan(op.clean_logs(raw, read_valid_ranges(spark, f"{folder}/valid_ranges.parquet")))
    built_in = _plan(op.clean_logs(raw))
    # The parsed readings stay in one projection below the bounds join in both
    # plans; were the reject filter folded into that projection, the parse
    # expressions would be repeated once per reference.
    assert built_in.count("try_cast") == with_table.count("try_cast")
    assert "LocalTableScan" in built_in and "ExistingRDD" not in built_in


def test_chained_cleaning_steps_parse_each_value_once(spark):
    plan = _plan(queries.normalize_result(spark, data_folder("sf0.001")))
    # Four readings and one timestamp, each cast once (plus the reading's
    # stripped fallback): the step filters must not repeat the parsing.
    assert plan.count("try_cast") == _plan(queries.coerce_numeric(spark, data_folder("sf0.001"))).count("try_cast") + 1


def _log_scans(df) -> int:
    """Scans of the log that ran, without those whose result was reused."""
    df.collect()
    final = _plan(df).split("== Initial Plan ==")[0]
    return sum("FileScan" in line and "Timestamp" in line for line in final.splitlines())


def test_rates_and_the_overall_rate_come_from_one_scan(spark):
    for query in (queries.flagged_batches, queries.elevated_temperature_ranges, queries.adjusted_batch_rates, queries.failure_hotspots):
        assert _log_scans(query(spark, data_folder("sf0.001"))) == 1, query.__name__


def test_retests_read_each_log_once(spark):
    # The log and that of the retest stations. No join of the runs with themselves.
    found = queries.retest_outcomes(spark, data_folder("sf0.001"))
    assert _log_scans(found) == 2
    assert "SortMergeJoin" not in _plan(found) and "HashJoin" not in _plan(found)


def test_runs_with_a_batch_are_repaired_without_a_shuffle(spark, monkeypatch):
    plans = []
    write = jobs.write_table
    monkeypatch.setattr(jobs, "write_table", lambda df, path: plans.append(_plan(df)) or write(df, path))
    queries.repair_ids(spark, data_folder("sf0.001"))
    assert len(plans) == 1 and "hashpartitioning" not in plans[0] and "Join LeftOuter" not in plans[0]
