"""Shifts of the failure rate: planted ones, and the cheapest cut found by trying every start."""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict

import numpy as np
import pytest

from failure_analytics.operators.change_points import rate_change_points, segment_starts
from failure_analytics.plans import queries
from failure_analytics.plans.inputs import LogTables
from tests.conftest import clean_rows, data_folder


def cost(days, total):
    runs, failures = sum(n for n, _ in days), sum(k for _, k in days)
    logs = sum(k * math.log(k / runs) for k in (failures, runs - failures) if k)
    return 1.5 * math.log(total) - logs


def least_cost(days):
    best = [0.0]
    for end in range(1, len(days) + 1):
        best.append(min(best[s] + cost(days[s:end], len(days)) for s in range(end)))
    return best[-1]


@pytest.mark.parametrize("seed", range(12))
def test_no_cut_is_cheaper(seed):
    made_up = np.random.default_rng(seed)
    levels = np.repeat(made_up.choice([0.0, 0.05, 0.3, 1.0], 5), made_up.integers(1, 14, 5))
    total = made_up.integers(1, 40, len(levels))
    failures = made_up.binomial(total, levels)
    days = list(zip(total.tolist(), failures.tolist()))
    edges = [*segment_starts(total, failures), len(days)]
    assert edges[0] == 0 and edges == sorted(set(edges))
    assert math.isclose(sum(cost(days[a:b], len(days)) for a, b in zip(edges, edges[1:])), least_cost(days), rel_tol=1e-9, abs_tol=1e-9)


def test_planted_shift_and_steady_test(spark):
    day = lambda i: dt.datetime(2026, 1, 1, 9) + dt.timedelta(days=i)
    rows = [{"Timestamp": day(i), "Test_Name": "shifts", "Result": "FAIL" if k < (1 if i < 10 else 6) else "PASS"} for i in range(20) for k in range(10)]
    rows += [{"Timestamp": day(i), "Test_Name": "steady", "Result": "FAIL" if k == 0 else "PASS"} for i in range(0, 20, 2) for k in range(5)]
    rows += [{"Timestamp": dt.datetime(1970, 1, 1), "Test_Name": "steady", "Result": "FAIL"}] * 50  # a clock reset
    rows += [{"Timestamp": day(3), "Test_Name": None}]
    found = [tuple(r) for r in rate_change_points(clean_rows(spark, rows)).collect()]
    date = lambda i: day(i).date()
    assert found == [
        ("shifts", date(0), date(9), 100, 10, 10.0),
        ("shifts", date(10), date(19), 100, 60, 60.0),
        ("steady", date(0), date(18), 50, 10, 20.0),
        (None, date(0), date(9), 126, 15, 11.9),
        (None, date(10), date(19), 125, 65, 52.0),
    ]
    assert rate_change_points(clean_rows(spark, rows).where("false")).count() == 0


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_periods_cover_each_series_at_least_cost(spark, name):
    series = defaultdict(lambda: defaultdict(lambda: [0, 0]))
    for r in LogTables.from_folder(spark, data_folder(name)).clean.collect():
        if r["Timestamp"].year != 1970:
            for test in {r["Test_Name"], None}:
                day = series[test][r["Timestamp"].date()]
                day[0] += 1
                day[1] += r["Result"] == "FAIL"
    periods = defaultdict(list)
    for r in queries.rate_change_points(spark, data_folder(name)).collect():
        periods[r["Test_Name"]].append(r)
    assert set(periods) == set(series)
    for test, found in periods.items():
        days = sorted(series[test])
        cut = [[d for d in days if p["Start_Date"] <= d <= p["End_Date"]] for p in found]
        assert [d for part in cut for d in part] == days
        parts = [[series[test][d] for d in part] for part in cut]
        assert [(p["Total"], p["Failures"]) for p in found] == [tuple(map(sum, zip(*part))) for part in parts]
        assert math.isclose(sum(cost(part, len(days)) for part in parts), least_cost([series[test][d] for d in days]), rel_tol=1e-9)
