"""Runs, devices and trends against plain Python over the same rows, and by hand where a rule is subtle."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from failure_analytics.operators import classify, trends
from failure_analytics.plans import queries
from failure_analytics.plans.inputs import LogTables
from tests.conftest import clean_rows, data_folder

SAMPLES = ("sf0.001", "odd")


@pytest.fixture(scope="module", params=SAMPLES)
def sample(request, spark):
    """A sample's clean log, alone and with the retests, as rows."""
    folder = data_folder(request.param)
    first = LogTables.from_folder(spark, folder).clean.collect()
    return folder, first, first + LogTables.from_folder(spark, folder, "retest_logs").clean.collect()


def close(a, b):
    return a == b or None not in (a, b) and math.isclose(a, b, rel_tol=1e-9)


def test_rising_failure_rates(spark, sample):
    folder, log, _ = sample
    weeks: dict = defaultdict(lambda: defaultdict(lambda: [0, 0]))
    for r in log:
        week = r["Timestamp"].isocalendar()[:2]
        for test in {r["Test_Name"], None} if week[0] != 1970 else ():
            weeks[test][week][0] += 1
            weeks[test][week][1] += r["Result"] == "FAIL"
    got = {r["Test_Name"]: r for r in queries.rising_failure_rates(spark, folder).collect()}
    assert got.keys() == weeks.keys()
    for test, found in weeks.items():
        rates = [round(bad / n * 100, 2) for _, (n, bad) in sorted(found.items())]
        score = sum((b > a) - (b < a) for a, b in combinations(rates, 2))
        assert (got[test]["Weeks"], got[test]["Score"]) == (len(rates), score)


def test_trend_score_and_p_value_by_hand(spark):
    """Rates of 0, 10, 10, 20, 30 %: nine pairs rise and one is tied, so V = (5*4*15 - 2*1*9) / 18 and z = 8 / sqrt(V)."""
    at = lambda week: dt.datetime(2026, 1, 5) + dt.timedelta(weeks=week)
    rows = [{"Timestamp": at(w), "Test_Name": "t", "Result": "FAIL" if i < bad else "PASS"} for w, bad in enumerate((0, 1, 1, 2, 3)) for i in range(10)]
    rows += [{"Timestamp": dt.datetime(1970, 1, 1), "Result": "FAIL"}, {"Timestamp": at(1), "Test_Name": "flat"}, {"Timestamp": at(2), "Test_Name": "flat"}]
    got = {r["Test_Name"]: r for r in trends.rising_failure_rates(clean_rows(spark, rows)).collect()}
    p = math.erfc(8 / math.sqrt((300 - 18) / 18) / math.sqrt(2))
    assert tuple(got["t"])[1:3] == (5, 9) and math.isclose(got["t"]["P_Value"], p) and got["t"]["Is_Rising"] == (p < 0.05)
    assert tuple(got["flat"])[1:] == (2, 0, 1.0, False) and set(got) == {"t", "flat", None}
    assert trends.rising_failure_rates(clean_rows(spark, rows[50:51])).count() == 0


def test_unmatched_codes_by_hand(spark):
    known = spark.createDataFrame([("ERR_T01", "x"), ("ERR_D02", "y"), ("ERR_V01", "z"), ("ERR", "short"), ("err_v01", "last"), ("ERR_T01 A", "long")], "Error_Code string, Failure_Category string")
    want = {
        "err_t01": ("ERR_T01", "x"), "　ERR_D02": ("ERR_D02", "y"), "ERR_V01 ": ("ERR_V01", "z"), "ERR_T01: rail slack": ("ERR_T01", "x"),
        "Err_t01 a.": ("ERR_T01 A", "long"), "ERR_T01 ab": ("ERR_T01", "x"), "": (None, None), "ERR_X99": (None, None), "ERR-S01": ("ERR", "short"),
        "ERR_T011": (None, None), "ERR_T01é": (None, None), "ERR_T01٣": (None, None), "x ERR_T01": (None, None),
    }
    codes = [*want, "err_t01", "ERR_T01"]
    got = classify.unmatched_error_codes(clean_rows(spark, [{"Result": "FAIL", "Error_Code": c} for c in codes]), known).collect()
    assert {r["Error_Code"]: (r["Known_Code"], r["Failure_Category"]) for r in got} == want
    assert sum(r["Failures"] for r in got) == len(codes) - 1


def test_unmatched_codes_add_up(spark, sample):
    folder, log, _ = sample
    known = {r["Error_Code"] for r in LogTables.from_folder(spark, folder).taxonomy.collect()}
    want = Counter(r["Error_Code"] for r in log if r["Result"] == "FAIL" and r["Error_Code"] not in known)
    assert {r["Error_Code"]: r["Failures"] for r in queries.unmatched_error_codes(spark, folder).collect()} == want
