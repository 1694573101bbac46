"""Repeated runs, timestamps with line breaks, and results of earlier job runs."""

from __future__ import annotations

import datetime as dt
import os
import shutil
import tempfile

import pytest

from failure_analytics import operators as op
from failure_analytics.operators.retests import retest_outcomes
from failure_analytics.plans import queries
from tests.conftest import clean_rows, data_folder, raw_rows


def test_retest_outcomes(spark):
    at = lambda month, day: dt.datetime(2025, month, day)
    run = lambda device, when, result, test="Burn_In_Soak": {
        "Device_ID": device, "Test_Name": test, "Timestamp": when, "Result": result}
    rows = [
        run("a", at(1, 1), "FAIL"), run("a", at(1, 1), "PASS"), run("a", at(1, 5), "FAIL"), run("a", at(4, 1), "PASS"),
        run("b", at(1, 1), "FAIL"), run("b", at(1, 2), "PASS", "Power_Ramp"), run(None, at(1, 3), "PASS"),
    ]
    got = [tuple(r) for r in retest_outcomes(clean_rows(spark, rows + rows)).collect()]
    assert got == [("Burn_In_Soak", 3, 2, 1, 50.0), ("Power_Ramp", 0, 0, 0, None)]


@pytest.mark.parametrize("end", ["\n", "\r", "\r\n"])
def test_a_timestamp_with_a_line_break_is_rejected(spark, end):
    rows = raw_rows(spark, [{}, {"Timestamp": "2025-01-06 10:00:00" + end}])
    assert op.clean_logs(rows).count() == 1


def test_results_of_earlier_runs_stay_readable(spark):
    top = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    results = []
    for name in ("a/t", "b/t", "a/t"):
        os.makedirs(f"{top}/{name}", exist_ok=True)
        shutil.copyfile(os.path.join(data_folder("sf0.001"), "test_logs.parquet"), f"{top}/{name}/test_logs.parquet")
        results.append(queries.clean_logs(spark, f"{top}/{name}"))
    assert len({r.count() for r in results}) == 1
