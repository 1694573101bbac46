"""Report findings over a small log whose outcome is worked out by hand."""

from __future__ import annotations

import tempfile

from failure_analytics.plans import queries
from tests.conftest import raw_rows


def test_every_rule_of_the_report_triggers(spark):
    """Ten batches of five runs; the last one runs another test at 95 °C and fails throughout.

    One more run has no batch and lies in no temperature bin, but counts
    towards the overall rate of 5 / 51.
    """
    hot = {"Batch_ID": "Batch_09", "Test_Name": "Burn_In_Soak", "Temperature": "95.0", "Result": "FAIL", "Error_Code": "ERR_T01"}
    rows = [hot if b == 9 else {"Batch_ID": f"Batch_0{b}"} for b in range(10) for _ in range(5)]
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    raw_rows(spark, [*rows, {"Batch_ID": None, "Temperature": "20.0"}]).write.parquet(f"{folder}/test_logs.parquet")

    assert [tuple(r)[1:] for r in queries.key_findings(spark, folder).collect()] == [
        ("highest_failure_test", True, "Burn_In_Soak"),
        ("high_temperature", True, "(90, 100]"),
        ("anomalous_batches", True, "Batch_09"),
        ("strong_correlation", True, "Temperature"),
    ]
    assert [tuple(r) for r in queries.elevated_temperature_ranges(spark, folder).collect()] == [("(90, 100]", 90.0, 100.0, 5, 5, 100.0)]
    batches = queries.flagged_batches(spark, folder).collect()
    assert [tuple(r) for r in batches] == [(f"Batch_0{b}", 5, 5 * (b == 9), 100.0 * (b == 9), b == 9) for b in range(10)]
