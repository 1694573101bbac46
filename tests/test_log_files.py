"""Logs of many files: each file is bound by its own column names, and one without a required column is an error."""

from __future__ import annotations

import tempfile
from collections import Counter

import pytest

from failure_analytics import streaming as st
from failure_analytics.plans import queries
from failure_analytics.sources.logs import LOG_COLUMNS, read_logs
from tests.conftest import data_folder, raw_rows

# Made-up values that CSV has to quote or keep as they are.
ODD = ['a "quoted", value', "two\nlines", "ends in return\r", " spaces ", "\ttab", "日本", "x" * 5000, "N/A", "", None, "'"]


def _files(spark, format, orders, missing=None):
    """A folder with one file for each column order, and what it holds; ``missing`` drops a column from that file."""
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/log"
    rows = raw_rows(spark, [{"Device_ID": value, "Execution_Time": value} for value in ODD]).coalesce(1)
    for i, order in enumerate(orders):
        part = rows.select(*[c for c in order if not (i == missing and c == "Voltage")])
        options = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False} if format == "csv" else {}
        part.write.mode("append").format(format).options(**options).save(folder)
    return folder, Counter(tuple(None if v in ("N/A", "") else v for v in r) for r in rows.collect() * len(orders))


ORDERS = [LOG_COLUMNS, LOG_COLUMNS[::-1], ("Extra", *LOG_COLUMNS)[1:]]


@pytest.mark.parametrize("format", ["csv", "parquet"])
def test_files_may_order_their_columns_differently(spark, format):
    folder, want = _files(spark, format, ORDERS)
    assert Counter(map(tuple, read_logs(spark, folder, format).collect())) == want


@pytest.mark.parametrize("missing", [0, 1, 2])
@pytest.mark.parametrize("format", ["csv", "parquet"])
def test_a_file_without_a_column_is_an_error(spark, format, missing):
    folder, _ = _files(spark, format, ORDERS, missing)
    with pytest.raises(Exception, match="lacks required column.*Voltage"):
        read_logs(spark, folder, format).collect()


def test_a_streamed_file_without_a_column_is_an_error(spark):
    folder, _ = _files(spark, "parquet", ORDERS, 2)
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    with pytest.raises(Exception, match="lacks required column.*Voltage"):
        st.stream_clean_logs(spark, folder, None, f"{out}/clean", f"{out}/rejects", f"{out}/checkpoint")


def test_csv_analysis_stops_before_writing(spark):
    folder, _ = _files(spark, "csv", ORDERS, 1)
    with pytest.raises(ValueError, match="Voltage"):
        queries.analyze_csv_logs(spark, folder, data_folder("sf0.001"))
