"""Edge cases of the rate, anomaly, trend, correlation, dashboard and report operators."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest

from failure_analytics import operators as op
from failure_analytics.operators import anomalies, correlation, rates, report, trends
from tests.conftest import clean_rows


def _fails(n_fail, n_pass, **kw):
    return [{"Result": "FAIL", **kw}] * n_fail + [{"Result": "PASS", **kw}] * n_pass


# Rates ----------------------------------------------------------------------


def test_temperature_bins_are_open_below(spark):
    temps = [20.0, 20.1, 30.0, 120.0, 120.1]
    clean = clean_rows(spark, [{"Temperature": t} for t in temps])
    rows = {r[0]: r["Total"] for r in op.rate_by_temperature(clean).collect()}
    assert rows["(20, 30]"] == 2 and rows["(110, 120]"] == 1 and sum(rows.values()) == 3
    assert len(rows) == 10


def test_voltage_bins_use_literal_edges(spark):
    clean = clean_rows(spark, [{"Voltage": v} for v in [0.7, 0.8, 1.1]])
    rows = {r[0]: r["Total"] for r in op.rate_by_voltage(clean).collect()}
    assert rows["(0.7, 0.8]"] == 1 and rows["(1.0, 1.1]"] == 1 and sum(rows.values()) == 2


def test_empty_bins_have_null_rate(spark):
    out = op.rate_by_duration(clean_rows(spark, [{"Execution_Time": 10.0}])).collect()
    assert [r["Execution_Time_bin"] for r in out][:2] == ["(0, 50]", "(50, 100]"]
    assert out[0]["Failure_Rate_Pct"] == 0.0 and out[1]["Total"] == 0 and out[1]["Failure_Rate_Pct"] is None


def test_rate_rounds_half_to_even_on_the_double(spark):
    clean = clean_rows(spark, _fails(1, 31))
    assert op.rate_by_batch(clean).first()["Failure_Rate_Pct"] == 3.12


def test_null_keys_are_left_out_of_groups_but_not_totals(spark):
    clean = clean_rows(spark, _fails(1, 1, Test_Name=None) + _fails(1, 1))
    assert op.rate_by_test(clean).count() == 1
    assert op.executive_summary(clean).first()["Total_Records"] == 4
    classified = op.classify_failures(op.extract_failures(clean))
    assert op.error_summary(classified).first()["Count"] == 1
    assert op.category_summary(classified).first()["Count"] == 2


# Anomalies ------------------------------------------------------------------


def _batches(spark, rates):
    rows = []
    for i, fail in enumerate(rates):
        rows += [{"Batch_ID": f"Batch_{i:02d}", "Result": "FAIL" if fail else "PASS"}]
    return clean_rows(spark, rows)


def test_zscore_flags_both_directions(spark):
    high = op.batch_zscores(_batches(spark, [0] * 8 + [1])).where("Is_Anomaly").collect()
    assert [(r["Batch_ID"], r["Z_Score"]) for r in high] == [("Batch_08", 2.667)]
    low = op.batch_zscores(_batches(spark, [1] * 8 + [0])).where("Is_Anomaly").collect()
    assert [(r["Batch_ID"], r["Z_Score"]) for r in low] == [("Batch_08", -2.667)]


def test_zscore_bound_for_few_groups(spark):
    out = op.batch_zscores(_batches(spark, [0] * 7 + [1])).where("Batch_ID = 'Batch_07'").first()
    assert out["Z_Score"] == 2.475 and not out["Is_Anomaly"]


def test_zscore_without_spread(spark):
    for rates in ([0, 0, 0], [1]):
        out = op.batch_zscores(_batches(spark, rates)).collect()
        assert all(r["Z_Score"] is None and r["Is_Anomaly"] is False for r in out)


def _daily(spark, counts, start=dt.date(2025, 1, 1)):
    rows = []
    for i, c in enumerate(counts):
        rows += [{"Timestamp": dt.datetime.combine(start + dt.timedelta(days=i), dt.time(12)), "Result": "FAIL"}] * c
    return op.daily_failure_counts(clean_rows(spark, rows))


def test_spike_needs_a_wide_enough_window(spark):
    daily = _daily(spark, [1] * 13 + [100])
    last7 = op.spike_bands(daily, 7).orderBy("Date").collect()[-1]
    assert last7["Upper_Bound"] == 108.7 and not last7["Is_Spike"]
    spikes = op.spike_days(daily, 14).collect()
    assert [(r["Date"], r["Upper_Bound"]) for r in spikes] == [(dt.date(2025, 1, 14), 74.2)]


def test_seven_day_window_never_flags(spark):
    rng = np.random.default_rng(7)
    daily = _daily(spark, [int(x) for x in rng.poisson(3, 60)] + [500])
    assert op.spike_bands(daily, 7).where("Is_Spike").count() == 0


def test_daily_gaps_are_filled(spark):
    rows = [{"Timestamp": dt.datetime(2025, 1, 1, 8), "Result": "FAIL"}, {"Timestamp": dt.datetime(2025, 1, 4, 8), "Result": "FAIL"},
            {"Timestamp": dt.datetime(2025, 1, 6, 8), "Result": "PASS"}]
    out = op.daily_failure_counts(clean_rows(spark, rows)).collect()
    assert [(r["Date"].day, r["Daily_Failures"]) for r in out] == [(1, 1), (2, 0), (3, 0), (4, 1)]
    assert op.daily_failure_counts(clean_rows(spark, [{"Result": "PASS"}])).count() == 0


def test_device_filter_precedes_moments(spark):
    rows = _fails(0, 3, Device_ID="A") + _fails(1, 2, Device_ID="B") + _fails(2, 0, Device_ID="C")
    out = op.device_zscores(clean_rows(spark, rows)).collect()
    assert sorted(r["Device_ID"] for r in out) == ["A", "B"]


# Trends ---------------------------------------------------------------------


def test_rolling_counts_rows_not_days(spark):
    daily = spark.createDataFrame(
        [(dt.date(2025, 1, 1), 10, 1, 10.0), (dt.date(2025, 1, 2), 10, 2, 20.0), (dt.date(2025, 1, 20), 10, 6, 60.0)],
        "Date date, Total bigint, Failures bigint, Failure_Rate_Pct double",
    )
    assert [r[1] for r in op.rolling_rate(daily, 7).collect()] == [10.0, 15.0, 30.0]


def test_rolling_mean_ties_round_to_even(spark):
    daily = spark.createDataFrame(
        [(dt.date(2025, 1, d), 1, 0, p) for d, p in [(1, 0.01), (2, 0.02)]],
        "Date date, Total bigint, Failures bigint, Failure_Rate_Pct double",
    )
    assert [r[1] for r in op.rolling_rate(daily, 7).collect()] == [0.01, 0.02]


def test_iso_weeks(spark):
    rows = [{"Timestamp": dt.datetime(2024, 12, 30, 1)}, {"Timestamp": dt.datetime(2021, 1, 3, 1)}]
    got = {(r["Year"], r["Week"]) for r in op.weekly_rate(clean_rows(spark, rows)).collect()}
    assert got == {(2025, 1), (2020, 53)}


def test_week_by_test_merges_years(spark):
    rows = [{"Timestamp": dt.datetime(2024, 1, 2, 1)}, {"Timestamp": dt.datetime(2025, 1, 2, 1)}]
    clean = clean_rows(spark, rows)
    assert op.weekly_rate(clean).count() == 2
    assert op.weekly_rate_by_test(clean).count() == 1
    assert op.weekly_rate_by_test(clean, by_year=True).count() == 2


def test_days_ignore_session_time_zone(spark):
    clean = clean_rows(spark, [{"Timestamp": dt.datetime(2025, 1, 1, 23, 30)}])
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        assert op.daily_rate(clean).first()["Date"] == dt.date(2025, 1, 1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


# Correlation ----------------------------------------------------------------


def _t_two_sided_p(t: float, df: int) -> float:
    """Brute-force two-sided Student-t p-value by numerical integration of the density."""
    x = np.linspace(abs(t), abs(t) + 400, 2_000_001)
    c = math.gamma((df + 1) / 2) / (math.sqrt(df * math.pi) * math.gamma(df / 2))
    y = c * (1 + x * x / df) ** (-(df + 1) / 2)
    return float(2 * np.trapezoid(y, x))


def test_point_biserial_and_p_value(spark):
    rows = [{"Temperature": float(x), "Result": "FAIL" if x >= 6 else "PASS"} for x in range(1, 11)]
    out = op.correlation_significance(clean_rows(spark, rows)).where("Feature = 'Temperature'").first()
    assert out["Correlation"] == 0.8704 and out["Strength"] == "Strong" and out["N"] == 10
    r = float(np.corrcoef(np.arange(1, 11), np.arange(1, 11) >= 6)[0, 1])
    t = r * math.sqrt(8 / (1 - r * r))
    assert t == pytest.approx(5.0, rel=1e-9)
    assert out["P_Value"] == pytest.approx(_t_two_sided_p(t, 8), rel=1e-6)
    assert out["Significant"]


def test_constant_inputs_and_small_samples(spark):
    passes = clean_rows(spark, [{"Temperature": float(x)} for x in range(10)])
    out = op.correlation_significance(passes).collect()
    assert all(r["Correlation"] is None and r["Strength"] == "Weak" and r["P_Value"] is None and not r["Significant"]
               for r in out)
    assert op.feature_correlations(clean_rows(spark, [{}] * 9)).count() == 0


# Dashboard and report --------------------------------------------------------


def test_box_statistics_example(spark):
    rates = spark.createDataFrame([("T", float(v)) for v in [0, 0, 0, 0, 50, 100]], "Test_Name string, Failure_Rate_Pct double")
    r = op.rate_distribution(rates).first()
    assert (r["N"], r["Q1"], r["Median"], r["Q3"], r["Whisker_Lo"], r["Whisker_Hi"], r["Outliers"]) == (
        6, 0.0, 0.0, 37.5, 0.0, 50.0, 1)


def test_approximate_quartiles_stay_within_rank_bound(spark):
    rng = np.random.default_rng(3)
    vals = [float(v) for v in rng.integers(0, 1000, 5000)]
    rates = spark.createDataFrame([("T", v) for v in vals], "Test_Name string, Failure_Rate_Pct double")
    r = op.approx_rate_distribution(rates).first()
    srt = np.sort(vals)
    for p, q in [(0.25, r["Q1"]), (0.5, r["Median"]), (0.75, r["Q3"])]:
        ranks = np.nonzero(srt == q)[0]
        assert ranks.size and min(abs(ranks - p * (len(vals) - 1))) <= 0.01 * len(vals)


def test_worst_test_ties_go_to_first_name(spark):
    clean = clean_rows(spark, _fails(1, 1, Test_Name="B") + _fails(1, 1, Test_Name="A") + _fails(0, 2, Test_Name="C"))
    assert op.worst_test(op.rate_by_test(clean)).first()["Test_Name"] == "A"


def test_empty_clean_log_keeps_schemas(spark):
    clean = clean_rows(spark, [{}]).limit(0)
    summary = op.executive_summary(clean).first()
    assert summary["Total_Records"] == 0 and summary["Overall_Failure_Rate_Pct"] == 0.0 and summary["First_Date"] is None
    classified = op.classify_failures(op.extract_failures(clean))
    assert op.error_summary(classified).columns[:3] == ["Error_Code", "Test_Name", "Failure_Category"]
    assert op.category_share(op.category_summary(classified)).count() == 0
    findings = op.key_findings(op.worst_test(op.rate_by_test(clean)), op.rate_by_temperature(clean),
                               op.overall_rate(clean), op.anomalous_batches(op.batch_zscores(clean)),
                               op.feature_correlations(clean)).collect()
    assert [(r["Finding_No"], r["Triggered"], r["Subject"]) for r in findings] == [
        (1, False, None), (2, False, None), (3, False, None), (4, False, None)]


def test_category_shares_add_up(spark):
    rows = [{"Result": "FAIL", "Error_Code": c} for c in ["ERR_T01", "ERR_V01", "ERR_V01", "", "err_t01", "ERR_B03"]]
    classified = op.classify_failures(op.extract_failures(clean_rows(spark, rows)))
    cats = {r[0]: r[1] for r in op.category_summary(classified).select("Failure_Category", "Count").collect()}
    assert cats == {"Timing Failure": 1, "Overcurrent": 2, "Unknown": 2, "Data Corruption": 1}
    share = op.category_share(op.category_summary(classified)).collect()
    assert sum(r["Count"] for r in share) == 6 and abs(sum(r["Share_Pct"] for r in share) - 100) < 0.5


def test_category_daily_counts_split_the_daily_failures(spark):
    day = dt.datetime(2025, 1, 6, 10, 0, 0)
    rows = (
        _fails(2, 3, Error_Code="ERR_T01")
        + _fails(1, 0, Error_Code="ERR_XYZ")
        + _fails(1, 0, Error_Code="ERR_T01", Timestamp=day + dt.timedelta(days=2))
    )
    clean = clean_rows(spark, rows)
    classified = op.classify_failures(op.extract_failures(clean))
    out = [tuple(r) for r in op.category_daily_counts(classified).collect()]
    cat = classified.where("Error_Code = 'ERR_T01'").first()["Failure_Category"]
    assert sorted(out) == sorted([
        (dt.date(2025, 1, 6), cat, 2), (dt.date(2025, 1, 6), "Unknown", 1), (dt.date(2025, 1, 8), cat, 1),
    ])
    daily = {r["Date"]: r["Daily_Failures"] for r in op.daily_failure_counts(clean).collect() if r["Daily_Failures"]}
    by_day = {}
    for d, _, n in out:
        by_day[d] = by_day.get(d, 0) + n
    assert by_day == daily


def test_batch_test_zscores_score_within_each_test(spark):
    rows = []
    for b in range(1, 7):
        batch = f"Batch_{b:02d}"
        # Test A: batch 6 fails far more often than the others; test B is uniform.
        rows += _fails(9 if b == 6 else 1, 11 if b == 6 else 19, Batch_ID=batch, Test_Name="A")
        rows += _fails(1, 9, Batch_ID=batch, Test_Name="B")
    out = op.batch_test_zscores(clean_rows(spark, rows)).collect()
    a = {r["Batch_ID"]: r for r in out if r["Test_Name"] == "A"}
    b = [r for r in out if r["Test_Name"] == "B"]
    rates = np.array([a[k]["Failure_Rate"] for k in sorted(a)])
    z = (rates - rates.mean()) / rates.std(ddof=1)
    assert [a[k]["Z_Score"] for k in sorted(a)] == [round(v, 3) + 0.0 for v in z]
    assert a["Batch_06"]["Failure_Rate"] == 0.45
    assert all(r["Z_Score"] is None and not r["Is_Anomaly"] for r in b)
    assert [(r["Test_Name"], r["Batch_ID"]) for r in out] == sorted((r["Test_Name"], r["Batch_ID"]) for r in out)


def test_report_findings_by_hand(spark):
    """Made-up log: one bad batch of ten, which runs hot, and one bad test; every rule of the report has something to find."""
    rows = []
    for batch in range(10):
        for i in range(20):
            bad = batch == 9 and i < 18
            rows.append({
                "Batch_ID": f"b{batch}", "Test_Name": "t1" if bad else "t2", "Temperature": 95.0 if bad else 45.0 + i % 2,
                "Result": "FAIL" if bad else "PASS",
            })
    clean = clean_rows(spark, rows)
    overall = report.overall_rate(clean)
    assert overall.first()[0] == pytest.approx(9.0)
    temperature, batches = rates.rate_by_temperature(clean), trends.batch_comparison(clean)
    assert [(r["Temperature_bin"], r["Total"]) for r in report.elevated_temperature_ranges(temperature, overall).collect()] == [("(90, 100]", 18)]
    assert [r["Batch_ID"] for r in report.flagged_batches(batches, overall).where("Is_Elevated").collect()] == ["b9"]
    found = correlation.correlation_significance(clean)
    hot = report.temperature_correlation(found).collect()
    r = np.corrcoef([x["Temperature"] for x in rows], [x["Result"] == "FAIL" for x in rows])[0, 1]
    assert len(hot) == 1 and hot[0]["Correlation"] == round(r, 4) and hot[0]["Strength"] == "Strong" and hot[0]["Significant"]
    findings = report.key_findings(
        report.worst_test(rates.rate_by_test(clean)), temperature, overall,
        anomalies.anomalous_batches(anomalies.batch_zscores(clean)), correlation.feature_correlations(clean),
    ).collect()
    assert [tuple(r)[2:] for r in findings] == [(True, "t1"), (True, "(90, 100]"), (True, "b9"), (True, "Temperature")]
