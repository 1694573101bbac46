"""The logistic model equals a brute-force Newton fit and refuses data without a finite maximum."""

from __future__ import annotations

import numpy as np
import pytest

from failure_analytics import operators as op
from tests.conftest import clean_rows

FEATURES = ["Temperature", "Voltage", "Frequency", "Execution_Time"]


def _newton(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    xx = np.column_stack([np.ones(len(y)), x])
    beta = np.zeros(xx.shape[1])
    for _ in range(100):
        p = 1 / (1 + np.exp(-xx @ beta))
        step = np.linalg.solve(xx.T @ (xx * (p * (1 - p))[:, None]), xx.T @ (y - p))
        beta += step
        if np.max(np.abs(step)) < 1e-12:
            break
    return beta


def test_coefficients_match_newton(spark):
    rng = np.random.default_rng(11)
    n = 3000
    x = np.column_stack([rng.uniform(20, 120, n), rng.uniform(0.7, 1.4, n), rng.uniform(1.0, 3.5, n),
                         rng.uniform(50, 300, n)])
    logit = -6 + 0.03 * x[:, 0] + 1.5 * x[:, 1] - 0.4 * x[:, 2] + 0.004 * x[:, 3]
    y = (rng.uniform(size=n) < 1 / (1 + np.exp(-logit))).astype(float)
    rows = [dict(zip(FEATURES, map(float, xi)), Result="FAIL" if yi else "PASS") for xi, yi in zip(x, y)]
    got = {r["Term"]: r["Coefficient"] for r in op.condition_failure_model(clean_rows(spark, rows)).collect()}
    want = _newton(x, y)
    assert list(got) == ["Intercept", *FEATURES]
    np.testing.assert_allclose([got[t] for t in got], want, rtol=1e-5, atol=1e-8)


def test_no_rows_without_finite_maximum(spark):
    separable = [{"Temperature": float(t), "Voltage": 1.0 + t / 1000, "Frequency": 2.0 + (t % 3) / 10,
                  "Execution_Time": 100.0 + t, "Result": "FAIL" if t > 50 else "PASS"} for t in range(100)]
    assert op.condition_failure_model(clean_rows(spark, separable)).count() == 0
    constant = [{"Temperature": float(t), "Result": "FAIL" if t % 3 == 0 else "PASS"} for t in range(100)]
    assert op.condition_failure_model(clean_rows(spark, constant)).count() == 0


def test_a_failing_solver_is_an_error(spark, monkeypatch):
    from pyspark.ml.regression import GeneralizedLinearRegression

    def fail(self, data):
        raise RuntimeError("executor lost")

    monkeypatch.setattr(GeneralizedLinearRegression, "fit", fail)
    rows = [{"Temperature": 20.0 + t, "Voltage": 1 + t % 7 / 10, "Frequency": 2 + t % 5 / 10, "Execution_Time": 90.0 + t % 11,
             "Result": "FAIL" if t % 3 else "PASS"} for t in range(60)]
    with pytest.raises(RuntimeError, match="executor lost"):
        op.condition_failure_model(clean_rows(spark, rows))


@pytest.mark.parametrize("solver_rows", (1500, 20))
def test_large_logs_are_fitted_from_a_sampled_start(spark, monkeypatch, solver_rows):
    """All rows count in the result, also if the sample is too small to have a maximum itself."""
    from pyspark.ml.regression import GeneralizedLinearRegression

    from failure_analytics.operators import model

    seen, fit = [], GeneralizedLinearRegression.fit
    monkeypatch.setattr(GeneralizedLinearRegression, "fit", lambda self, data: seen.append(data.count()) or fit(self, data))
    monkeypatch.setattr(model, "SOLVER_ROWS", solver_rows)
    rng = np.random.default_rng(5)
    n = 3000
    x = np.column_stack([rng.uniform(20, 120, n), rng.uniform(0.7, 1.4, n), rng.uniform(1.0, 3.5, n), rng.uniform(50, 300, n)])
    y = (rng.uniform(size=n) < 1 / (1 + np.exp(6 - 0.04 * x[:, 0]))).astype(float)
    rows = [dict(zip(FEATURES, map(float, xi)), Result="FAIL" if yi else "PASS") for xi, yi in zip(x, y)]
    got = [r["Coefficient"] for r in op.condition_failure_model(clean_rows(spark, rows)).collect()]
    np.testing.assert_allclose(got, _newton(x, y), rtol=1e-7, atol=1e-10)
    assert len(seen) == 1 and seen[0] < 2 * solver_rows
    separable = [{**r, "Result": "FAIL" if r["Temperature"] > 50 else "PASS"} for r in rows]
    assert op.condition_failure_model(clean_rows(spark, separable)).count() == 0
