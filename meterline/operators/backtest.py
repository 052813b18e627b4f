"""How the fare model holds up from month to month, and how far its inputs move."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterline.operators.model import FEATURE_COLUMNS, LABEL, finite_rows
from meterline.sources.constant import constant_frame

#: An intercept, the features and the label: their products' sums hold all that least squares needs.
TERMS = ["_one", *FEATURE_COLUMNS, LABEL]


def monthly_moments(features: DataFrame) -> dict[str, np.ndarray]:
    """Per month: the sums of all products of two terms over its complete rows, in one pass; months ascend."""
    rows = finite_rows(features).select("source_month", F.lit(1.0).alias("_one"), *[F.col(c).cast("double").alias(c) for c in TERMS[1:]])
    pairs = [(i, j) for i in range(len(TERMS)) for j in range(i, len(TERMS))]
    sums = rows.groupBy("source_month").agg(*[F.sum(F.col(TERMS[i]) * F.col(TERMS[j])).alias(f"m{i}_{j}") for i, j in pairs])
    out = {}
    for row in sorted(sums.collect()):  # one row per month
        moments = np.zeros((len(TERMS), len(TERMS)))
        for (i, j), value in zip(pairs, row[1:], strict=True):
            moments[i, j] = moments[j, i] = value
        out[row[0]] = moments
    return out


def solve(moments: np.ndarray) -> np.ndarray:
    """Least-squares coefficients, intercept first; the smallest of several solutions."""
    n, means = moments[0, 0], moments[0, 1:] / moments[0, 0]
    spread = moments[1:, 1:] - n * np.outer(means, means)
    scale = np.sqrt(np.maximum(np.diag(spread)[:-1], 0))
    scale[scale <= 1e-9 * (1 + np.abs(means[:-1])) * np.sqrt(n)] = np.inf  # a constant column explains nothing
    slopes = np.linalg.lstsq(spread[:-1, :-1] / np.outer(scale, scale), spread[:-1, -1] / scale, rcond=1e-12)[0] / scale
    return np.concatenate([[means[-1] - slopes @ means[:-1]], slopes])


def backtest_fare_model(features: DataFrame, max_rmse: float = 10.0) -> DataFrame:
    """Per month but the first: how well a model of all earlier months predicts it.

    Columns: ``source_month, n_train, n_test, rmse, mean_error, passed``.  The rows are read once;
    every model and every error follows from the months' sums of products.
    """
    rows, past = [], None
    for month, moments in monthly_moments(features).items():
        if past is not None:
            # The error is a weighted sum of the terms, the label counting against it.
            weights = np.append(solve(past), -1.0)
            n = moments[0, 0]
            rmse = float(np.sqrt(max(weights @ moments @ weights, 0.0) / n))
            rows.append((month, int(past[0, 0]), int(n), rmse, float(weights @ moments[0] / n), rmse < max_rmse))
        past = moments if past is None else past + moments
    return constant_frame(features.sparkSession, rows, "source_month string, n_train bigint, n_test bigint, rmse double, mean_error double, passed boolean")


def feature_drift(features: DataFrame) -> DataFrame:
    """Per month but the first and column: the largest gap between its distribution and that of the month before.

    Columns: ``source_month, previous_month, feature, n_rows, n_previous, drift``.  Each month's values are
    counted once; running counts of both months over their common values give the gap at every value.
    """
    named = [F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value")) for c in [*FEATURE_COLUMNS, LABEL]]
    counts = features.select("source_month", F.explode(F.array(*named)).alias("v")).groupBy("source_month", "v.feature", "v.value").agg(F.count("*").alias("n"))
    months = [r[0] for r in features.select("source_month").distinct().orderBy("source_month").collect()]
    # A month is compared with the one before it and with the one after it.
    roles = [(m, m, p, True) for p, m in zip(months, months[1:])] + [(p, m, p, False) for p, m in zip(months, months[1:])]
    pairs = constant_frame(features.sparkSession, roles, "_month string, source_month string, previous_month string, now boolean")
    sides = counts.withColumnRenamed("source_month", "_month").join(F.broadcast(pairs), "_month")
    number = lambda now: F.sum(F.when(F.col("value").isNotNull() & (F.col("now") == now), F.col("n")).otherwise(0))
    group = ["source_month", "previous_month", "feature"]
    both = sides.groupBy(*group, "value").agg(number(True).alias("n_rows"), number(False).alias("n_previous"))
    so_far = Window.partitionBy(*group).orderBy("value").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy(*group)
    share = lambda c: F.try_divide(F.sum(c).over(so_far).cast("double"), F.sum(c).over(whole))
    gaps = both.withColumn("gap", F.abs(share("n_rows") - share("n_previous")))
    return gaps.groupBy(*group).agg(F.sum("n_rows").alias("n_rows"), F.sum("n_previous").alias("n_previous"), F.max("gap").alias("drift"))


__all__ = ["backtest_fare_model", "feature_drift", "monthly_moments", "solve"]
