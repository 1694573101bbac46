"""Logistic model of failure probability on the operating conditions.

The maximum-likelihood fit uses Spark ML's generalized linear regression
(binomial family, logit link) solved by iteratively reweighted least
squares: each iteration is one distributed pass that sums a 5 x 5 normal
matrix, and converges quadratically to the unpenalised maximum.

That solver turns each row into a vector in every pass. For a large log it
therefore only finds the start, from a sample. The same iterations over all
rows, summed by generated code, then lead to the maximum of the whole log.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from failure_analytics.functions.expressions import is_fail
from failure_analytics.operators.correlation import FEATURES

MODEL_SCHEMA = "Term string, Coefficient double"
# Rows up to which Spark ML's solver fits the whole log; of a larger one it gets a sample of about this size.
SOLVER_ROWS = 1_000_000


def _solve(data: DataFrame, features: Sequence[str], n: int, max_iter: int, tol: float) -> list[float] | None:
    """Intercept and coefficients by Spark ML's solver, None without a finite maximum."""
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import GeneralizedLinearRegression

    assembled = VectorAssembler(inputCols=list(features), outputCol="features").transform(data)
    glr = GeneralizedLinearRegression(
        family="binomial", link="logit", maxIter=max_iter, tol=tol, regParam=0.0, fitIntercept=True
    )
    model = glr.fit(assembled)
    summary = model.summary
    coefs = [float(model.intercept), *[float(c) for c in model.coefficients]]
    separated = summary.deviance <= 1e-9 * n
    if summary.numIterations >= max_iter or separated or not all(math.isfinite(c) for c in coefs):
        return None
    return coefs


def _refine(
    data: DataFrame, features: Sequence[str], spans: Row, start: list[float] | None, max_iter: int, tol: float
) -> list[float] | None:
    """Intercept and coefficients that maximise the likelihood of all rows, by Newton's method from ``start``.

    Works on features of mean 0 and deviation 1, which keeps the normal matrix
    well conditioned. Without a start, all features begin without effect.
    """
    mean = np.array([spans[f"_mean_{f}"] for f in features])
    scale = np.array([spans[f"_scale_{f}"] for f in features])
    if start is None:
        b = np.array([math.log(spans["_failed"] / (1 - spans["_failed"])), *[0.0] * len(features)])
    else:
        b = np.array([start[0] + np.dot(start[1:], mean), *(start[1:] * scale)])
    x = [F.lit(1.0), *[F.col(f"_x{i}") for i in range(len(features))]]
    scaled = data.select("label", *[((F.col(f) - float(m)) / float(s)).alias(f"_x{i}") for i, (f, m, s) in enumerate(zip(features, mean, scale))])
    pairs = [(i, j) for i in range(len(x)) for j in range(i + 1)]
    for _ in range(max_iter):
        logit = sum((F.lit(float(c)) * v for c, v in zip(b[1:], x[1:])), F.lit(float(b[0])))
        sums = (
            scaled.withColumn("_p", 1 / (1 + F.exp(-logit)))
            .withColumns({"_left": F.col("label") - F.col("_p"), "_weight": F.col("_p") * (1 - F.col("_p"))})
            .agg(
                F.sum(F.abs("_left")),
                *[F.sum(F.col("_left") * v) for v in x],
                *[F.sum(F.col("_weight") * x[i] * x[j]) for i, j in pairs],
            )
            .first()
        )
        normal = np.zeros((len(x), len(x)))
        for (i, j), total in zip(pairs, sums[1 + len(x):]):
            normal[i, j] = normal[j, i] = total
        if sums[0] <= 1e-9 * spans["n"]:
            return None  # the outcomes are separable
        try:
            step = np.linalg.solve(normal, np.array(sums[1:1 + len(x)]))
        except np.linalg.LinAlgError:
            return None
        b = b + step
        if not np.isfinite(b).all():
            return None
        if np.abs(step).max() < tol:
            slopes = b[1:] / scale
            return [float(b[0] - np.dot(slopes, mean)), *map(float, slopes)]
    return None


def condition_failure_model(
    clean: DataFrame,
    features: Sequence[str] = FEATURES,
    result: str = "Result",
    max_iter: int = 100,
    tol: float = 1e-10,
) -> DataFrame:
    """Coefficients of ``logit P(FAIL) = b0 + sum(b_i * x_i)``, one row per term.

    Terms are ``Intercept`` and the features in their own units, without
    scaling or penalty. No rows when no finite maximum exists: a constant
    feature or outcome, or separable outcomes (the iterations then do not
    converge, or the fit becomes perfect).
    """
    spark = clean.sparkSession
    empty = spark.createDataFrame([], MODEL_SCHEMA)
    read = clean.select(*[F.col(f).cast("double").alias(f) for f in features], is_fail(result).cast("double").alias("label"))
    # Each solver iteration is one pass over these five numbers per row.
    read.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        # Rows are dropped after they are stored: a filter below would parse each reading again.
        data = read.dropna()
        spans = data.agg(
            F.count(F.lit(1)).alias("n"),
            F.avg("label").alias("_failed"),
            *[(F.min(c) < F.max(c)).alias(c) for c in [*features, "label"]],
            *[F.avg(c).alias(f"_mean_{c}") for c in features],
            *[F.stddev_pop(c).alias(f"_scale_{c}") for c in features],
        ).first()
        if spans is None or spans["n"] <= len(features) + 1 or not all(spans[c] for c in [*features, "label"]):
            return empty
        n = spans["n"]
        if n <= SOLVER_ROWS:
            coefs = _solve(data, features, n, max_iter, tol)
        else:
            sample = data.sample(SOLVER_ROWS / n, seed=1).persist(StorageLevel.MEMORY_AND_DISK)
            try:
                start = _solve(sample, features, SOLVER_ROWS, max_iter, tol)
            finally:
                sample.unpersist()
            coefs = _refine(data, features, spans, start, max_iter, tol)
        if coefs is None:
            return empty
        return spark.createDataFrame(list(zip(["Intercept", *features], coefs)), MODEL_SCHEMA)
    finally:
        read.unpersist()
