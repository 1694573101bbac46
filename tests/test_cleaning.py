"""Cleaning rules on hand-built raw rows, including odd spellings and dirty values."""

from __future__ import annotations

import datetime as dt

from failure_analytics import operators as op
from failure_analytics.sources.logs import select_log_columns
from tests.conftest import raw_rows


def _reason(spark, **row):
    tagged = op.tag_rejects(select_log_columns(raw_rows(spark, [row])), None)
    return tagged.select("Reject_Reason").first()[0]


def test_na_tokens_are_exact(spark):
    raw = select_log_columns(raw_rows(spark, [{"Device_ID": "N/A"}, {"Device_ID": " N/A"}, {"Device_ID": "NONE"},
                                              {"Device_ID": ""}, {"Device_ID": "-1.#QNAN"}]))
    assert [r[0] for r in raw.select("Device_ID").collect()] == [None, " N/A", "NONE", None, None]


def test_missing_readings(spark):
    for bad in ["", "N/A", "NaN", "abc", "1d", "0x1p0", "1,044", "1.04V", "--", "nan"]:
        assert _reason(spark, Voltage=bad) == "missing_value", bad


def test_number_spellings_are_parsed(spark):
    raw = select_log_columns(raw_rows(spark, [{"Voltage": v} for v in ["1.0440", "1.044e+00", " 1.5\t", "1.", ".9", "+1.2"]]))
    assert [r[0] for r in op.coerce_numeric(raw).select("Voltage").collect()] == [1.044, 1.044, 1.5, 1.0, 0.9, 1.2]


def test_bounds_are_inclusive(spark):
    kept = [{"Voltage": "0.5"}, {"Voltage": "2.0"}, {"Temperature": "-40"}, {"Temperature": "150"},
            {"Execution_Time": "0"}]
    for row in kept:
        assert _reason(spark, **row) is None, row


def test_out_of_range_values(spark):
    for row in [{"Voltage": "2.001"}, {"Voltage": "inf"}, {"Voltage": "-Infinity"}, {"Temperature": "-999"},
                {"Execution_Time": "-1"}, {"Frequency": "5.01"}]:
        assert _reason(spark, **row) == "out_of_range", row


def test_first_failed_check_counts_once(spark):
    assert _reason(spark, Voltage="9999", Temperature="-999") == "out_of_range"
    assert _reason(spark, Temperature="", Voltage="9999", Timestamp="bad") == "missing_value"
    assert _reason(spark, Voltage="9999", Result="ABORT") == "out_of_range"


def test_bad_timestamps(spark):
    for ts in ["2025-02-30 00:00:00", "2025", "", None, "13/01/2026 08:15:00", "2026-01-13T08:15:00",
               "2026-01-13 25:61:00", "2026-01-13 24:00:00", "2026-01-13 1:00:00", "word"]:
        assert _reason(spark, Timestamp=ts) == "bad_timestamp", ts


def test_clock_reset_rows_are_valid(spark):
    clean = op.clean_logs(select_log_columns(raw_rows(spark, [{"Timestamp": "1970-01-01 03:04:05"}])))
    assert clean.first()["Timestamp"] == dt.datetime(1970, 1, 1, 3, 4, 5)


def test_result_normalisation(spark):
    rows = [{"Result": r} for r in ["\tfail", " Pass ", "FAIL\r", " pass　", "ABORT", "", None, "P",
                                     "ＦＡＩＬ"]]
    tagged = op.tag_rejects(select_log_columns(raw_rows(spark, rows)))
    got = [(r["_Result"] if r["Reject_Reason"] is None else r["Reject_Reason"]) for r in tagged.collect()]
    assert got == ["FAIL", "PASS", "FAIL", "PASS"] + ["invalid_result"] * 5


def test_error_code_fill_and_verbatim(spark):
    rows = [{"Error_Code": None}, {"Error_Code": "N/A"}, {"Error_Code": "err_t01"}, {"Error_Code": "ERR_V01 "},
            {"Error_Code": "ERR_T01", "Result": "PASS"}]
    clean = op.clean_logs(select_log_columns(raw_rows(spark, rows)))
    assert [r[0] for r in clean.select("Error_Code").collect()] == ["", "", "err_t01", "ERR_V01 ", "ERR_T01"]


def test_report_laws(spark):
    rows = [{}, {"Voltage": "x"}, {"Voltage": "9"}, {"Timestamp": "2025"}, {"Result": "RETEST"}, {}]
    raw = select_log_columns(raw_rows(spark, rows))
    report = op.cleaning_report(raw).first().asDict()
    assert report == {
        "rows_with_missing_values": 1, "rows_out_of_range": 1, "rows_bad_timestamp": 1,
        "rows_invalid_result": 1, "rows_removed": 4, "rows_remaining": 2,
    }
    rejects = op.quarantine_rejects(raw)
    assert rejects.count() + op.clean_logs(raw).count() == raw.count()
    assert rejects.where("Reject_Reason = 'missing_value'").first()["Voltage"] == "x"


def test_empty_input_gives_zero_report(spark):
    raw = select_log_columns(raw_rows(spark, [{}]).limit(0))
    assert list(op.cleaning_report(raw).first()) == [0, 0, 0, 0, 0, 0]
    assert op.clean_logs(raw).count() == 0


def test_valid_ranges_table_overrides_defaults(spark):
    ranges = spark.createDataFrame([("Voltage", 1.0, 1.1)], "Column_Name string, Min_Value double, Max_Value double")
    raw = select_log_columns(raw_rows(spark, [{"Voltage": "1.05"}, {"Voltage": "0.9"}, {"Temperature": "149"}]))
    reasons = [r[0] for r in op.tag_rejects(raw, ranges).select("Reject_Reason").collect()]
    assert reasons == [None, "out_of_range", None]


def test_missing_column_is_an_error(spark):
    df = raw_rows(spark, [{}]).drop("Result")
    try:
        select_log_columns(df)
    except ValueError as e:
        assert "Result" in str(e)
    else:
        raise AssertionError("a missing column must be rejected")


def test_columns_bound_by_name(spark):
    df = raw_rows(spark, [{}])
    reordered = df.select(*reversed(df.columns))
    assert select_log_columns(reordered).collect() == select_log_columns(df).collect()


def test_sort_and_preview_order(spark):
    rows = [{"Timestamp": "2025-01-06 10:00:02"}, {"Timestamp": "2025-01-06 10:00:01", "Device_ID": "B"},
            {"Timestamp": "2025-01-06 10:00:01", "Device_ID": "A"}, {"Timestamp": "2025-01-06 10:00:01", "Device_ID": None}]
    clean = op.clean_logs(select_log_columns(raw_rows(spark, rows))).repartition(3)
    assert [r["Device_ID"] for r in op.sort_by_time(clean).collect()] == [None, "A", "B", "DEV_001_0001"]
    assert [r["Device_ID"] for r in op.preview_logs(clean, 2).collect()] == [None, "A"]


def test_reject_summary_counts_reason_and_batch(spark):
    missing, out_of_range, _, invalid = op.REJECT_REASONS
    raw = raw_rows(spark, [
        {"Voltage": None}, {"Voltage": "n/a"}, {"Temperature": "999"},
        {"Batch_ID": None, "Result": "MAYBE"}, {"Batch_ID": "Batch_02", "Temperature": "-41"}, {},
    ])
    out = [tuple(r) for r in op.reject_summary(op.quarantine_rejects(raw)).collect()]
    ties = sorted([(out_of_range, "Batch_01", 1), (out_of_range, "Batch_02", 1), (invalid, None, 1)],
                  key=lambda r: (r[0], r[1] is not None, r[1] or ""))
    assert out == [(missing, "Batch_01", 2), *ties]
