"""Hotspots, adjusted rates, repaired IDs and the stored log against plain Python over the same rows."""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile
from collections import Counter, defaultdict
from itertools import combinations

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from failure_analytics import streaming as st
from failure_analytics.operators import hotspots, repairs
from failure_analytics.plans import log_store, queries
from failure_analytics.plans.inputs import LogTables
from failure_analytics.sources.logs import LOG_COLUMNS, read_logs
from tests.conftest import clean_rows, data_folder, raw_rows

FACTORS = ["Batch_ID", "Test_Name", "Temperature_bin", "Voltage_bin"]


@pytest.fixture(scope="module", params=("sf0.001", "odd"))
def sample(request, spark):
    folder = data_folder(request.param)
    tables = LogTables.from_folder(spark, folder)
    return folder, tables.clean.collect(), {
        "Temperature": queries.rate_by_temperature(spark, folder).collect(),
        "Voltage": queries.rate_by_voltage(spark, folder).collect(),
    }


def factors(row, bins):
    """A row's batch, test and bins, from the listed bins' own limits."""
    found = [next((b[0] for b in bins[c] if b["Bin_Lo"] < row[c] <= b["Bin_Hi"]), None) for c in ("Temperature", "Voltage")]
    return row["Batch_ID"], row["Test_Name"], *found


def rate(bad, n):
    return round(bad / n * 100, 2)


def upper_tail(k, n, p):
    """Probability of at least ``k`` successes in ``n`` trials, term by term."""
    chosen = lambda i: math.lgamma(n + 1) - math.lgamma(i + 1) - math.lgamma(n - i + 1)
    return math.fsum(math.exp(chosen(i) + i * math.log(p) + (n - i) * math.log1p(-p)) for i in range(k, n + 1))


def brute_hotspots(rows):
    """Hot combinations from a list of (factors, failed)."""
    overall = sum(bad for _, bad in rows) / len(rows)
    groups = defaultdict(lambda: [0, 0])
    for values, bad in rows:
        for size in range(1, 5):
            for fixed in combinations(range(4), size):
                if all(values[i] is not None for i in fixed):
                    group = groups[tuple(values[i] if i in fixed else None for i in range(4))]
                    group[0] += 1
                    group[1] += bad
    hot = {
        key: (n, bad, rate(bad, n)) for key, (n, bad) in groups.items()
        if rate(bad, n) > 200 * overall and upper_tail(bad, n, overall) * len(groups) < 0.05
    }
    within = lambda a, b: a != b and all(x is None or x == y for x, y in zip(a, b))
    return {key: found for key, found in hot.items() if not any(within(other, key) for other in hot)}


def test_failure_hotspots(spark, sample):
    folder, log, bins = sample
    want = brute_hotspots([(factors(r, bins), r["Result"] == "FAIL") for r in log])
    got = queries.failure_hotspots(spark, folder)
    assert got.columns == [*FACTORS, "Total", "Failures", "Failure_Rate_Pct"]
    assert {tuple(r)[:4]: tuple(r)[4:] for r in got.collect()} == want


def test_hotspots_name_the_broadest_cause(spark):
    """Batch b fails at one test only; test u fails for every batch, a NULL one included."""
    rows = [{"Batch_ID": b, "Test_Name": t, "Voltage": v, "Result": "FAIL" if (t == "u" or (b, t) == ("b", "t")) and i < 15 else "PASS"}
            for b in ("a", "b", "c", "d", "e", None) for t in "tuvwxyz" for v in (0.7, 1.05) for i in range(20)]
    log = clean_rows(spark, rows)
    got = {tuple(r)[:4]: tuple(r)[4:] for r in hotspots.failure_hotspots(log).collect()}
    values = lambda r: (r["Batch_ID"], r["Test_Name"], "(60, 70]", None if r["Voltage"] == 0.7 else "(1.0, 1.1]")
    assert got == brute_hotspots([(values(r), r["Result"] == "FAIL") for r in rows])
    assert got == {(None, "u", None, None): (240, 180, 75.0), ("b", "t", None, None): (40, 30, 75.0)}
    assert hotspots.failure_hotspots(log.where("Result = 'PASS'")).count() == 0
    assert hotspots.failure_hotspots(log.limit(0)).count() == 0


def test_adjusted_batch_rates(spark, sample):
    folder, log, bins = sample
    kinds, batches = defaultdict(lambda: [0, 0]), defaultdict(lambda: [0, 0, 0.0])
    for r in log:
        kind = kinds[factors(r, bins)[1:]]
        kind[0] += 1
        kind[1] += r["Result"] == "FAIL"
    for r in log:
        n, bad = kinds[factors(r, bins)[1:]]
        for i, x in enumerate((1, r["Result"] == "FAIL", bad / n)):
            batches[r["Batch_ID"]][i] += x
    overall = sum(r["Result"] == "FAIL" for r in log) / len(log)
    batches.pop(None, None)
    got = {r["Batch_ID"]: r for r in queries.adjusted_batch_rates(spark, folder).collect()}
    assert got.keys() == batches.keys()
    for batch, (n, bad, expected) in batches.items():
        row = got[batch]
        assert (row["Total"], row["Failures"]) == (n, bad) and math.isclose(row["Expected"], expected, rel_tol=1e-9)
        assert row["Ratio"] is None if not expected else math.isclose(row["Ratio"], bad / expected, rel_tol=1e-9)
        assert row["Ratio"] is None or math.isclose(row["Adjusted_Rate_Pct"], bad / expected * overall * 100, rel_tol=1e-9)


def test_repaired_ids(spark, sample):
    folder, log, _ = sample
    upper = lambda s: "".join(c.upper() if "a" <= c <= "z" else c for c in s.strip()) or None if s is not None else None
    batches = defaultdict(set)
    for r in log:
        if r["Batch_ID"] is not None:
            batches[upper(r["Device_ID"])].add(r["Batch_ID"])
    want = Counter()
    for r in log:
        device, batch = upper(r["Device_ID"]), r["Batch_ID"]
        if batch is None and device is not None and len(batches[device]) == 1:
            (batch,) = batches[device]
        new = {**r.asDict(), "Device_ID": device, "Batch_ID": batch}
        want[(*[new[c] for c in LOG_COLUMNS], device != r["Device_ID"], batch != r["Batch_ID"])] += 1
    got = queries.repair_ids(spark, folder)
    assert Counter(map(tuple, got.collect())) == want
    again = repairs.repair_ids(got)
    assert Counter(tuple(r)[:10] for r in again.collect()) == Counter(tuple(r)[:10] for r in got.collect())
    assert again.where("Device_Repaired or Batch_Repaired").count() == 0


def test_ids_are_repaired_only_where_the_device_settles_them(spark):
    ids = [(" dev_1　", None), ("DEV_1", "b"), ("dev_2", None), ("DEV_2", "b"), ("DEV_2", "B"), (" ", None), (None, None), (None, "b"), ("dev_ß", None)]
    got = repairs.repair_ids(clean_rows(spark, [{"Device_ID": d, "Batch_ID": b} for d, b in ids])).collect()
    want = [("DEV_1", "b", True, True), ("DEV_1", "b", False, False), ("DEV_2", None, True, False), ("DEV_2", "b", False, False), ("DEV_2", "B", False, False),
            (None, None, True, False), (None, None, False, False), (None, "b", False, False), ("DEV_ß", None, True, False)]
    assert Counter((r["Device_ID"], r["Batch_ID"], r["Device_Repaired"], r["Batch_Repaired"]) for r in got) == Counter(want)


def brute_rates(first, second):
    """Daily rates of two deliveries, each run counted once."""
    days = defaultdict(lambda: [0, 0, 0, 0])
    for run in {*first, *second}:
        for i, x in enumerate((1, run[7] == "FAIL", run in first, run in first and run[7] == "FAIL")):
            days[run[0].date()][i] += x
    return {day: (n, bad, rate(bad, n), rate(old_bad, old) if old else None) for day, (n, bad, old, old_bad) in days.items()}


def test_loaded_deliveries(spark, sample):
    folder, log, _ = sample
    retests = LogTables.from_folder(spark, folder, "retest_logs").clean.collect()
    got = queries.load_log_delivery(spark, folder).collect()
    assert {tuple(r)[0]: tuple(r)[1:] for r in got} == brute_rates(set(map(tuple, log)), set(map(tuple, retests)))


def test_repeated_and_interrupted_loads_change_nothing(spark, monkeypatch):
    at = lambda month, day: dt.datetime(2026, month, day)
    first = clean_rows(spark, [{"Timestamp": at(1, 1)}, {"Timestamp": at(1, 1)}, {"Timestamp": at(1, 2), "Batch_ID": None}, {"Timestamp": at(2, 1)}])
    second = clean_rows(spark, [{"Timestamp": at(1, 2), "Batch_ID": None}, {"Timestamp": at(1, 2), "Result": "FAIL"}, {"Timestamp": at(3, 1)}])
    store = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    log_store.load_delivery(first.limit(0), store)
    assert log_store.daily_rates(spark, store).count() == 0
    log_store.load_delivery(first, store)
    log_store.load_delivery(first, store)
    with monkeypatch.context() as broken, pytest.raises(ZeroDivisionError):  # stops after the runs were written
        broken.setattr(log_store, "_latest_rates", lambda *_: 1 / 0)
        log_store.load_delivery(second, store)
    assert log_store.stored_runs(spark, store).count() == 3
    log_store.load_delivery(second, store)
    want = brute_rates(set(map(tuple, first.collect())), set(map(tuple, second.collect())))
    for _ in range(2):
        assert {r[0]: tuple(r)[1:] for r in log_store.daily_rates(spark, store).collect()} == want
        assert log_store.stored_runs(spark, store).count() == sum(n for n, *_ in want.values()) == 5
        log_store.load_delivery(second, store)
    # Only days with new runs were written by the load that brought them.
    written = spark.read.parquet(f"{store}/daily_rates").where("Previous_Rate_Pct is not null").collect()
    assert [r["Date"] for r in written] == [dt.date(2026, 1, 2)]


def test_runs_are_shuffled_once_before_they_are_stored(spark, monkeypatch):
    plans = {}
    write = DataFrameWriter.parquet

    def record(self, path, *args, **kwargs):
        if "/runs/" in path:
            plans[path] = self._df._jdf.queryExecution().executedPlan().toString()
        return write(self, path, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", record)
    source, store, out = (tempfile.mkdtemp(prefix="run-", dir="/tmp") for _ in range(3))
    raw_rows(spark, [{}, {}]).coalesce(1).write.mode("append").parquet(source)
    log_store.load_delivery(clean_rows(spark, [{}, {}]), store)
    st.stream_deduplicate_logs(spark, source, None, f"{out}/table", f"{out}/checkpoint")
    assert [plan.count("Exchange hashpartitioning") for plan in plans.values()] == [1, 1]
