"""Fare model steps: exact split size, training-set scaling, least squares."""

from __future__ import annotations

import datetime as dt
import math
import random

import numpy as np
from pyspark.sql import functions as F

from meterline.operators import model as ops
from meterline.plans.model import train_from_clean
from tests.helpers import trip, trips_df


def _clean(spark, n=400, exact_linear=False, seed=3):
    random.seed(seed)
    rows = []
    for i in range(n):
        d = round(random.uniform(0.5, 20), 2)
        pax = float(random.randint(1, 4))
        rate = float(random.choice([1, 1, 1, 2, 5]))
        pu, do = random.randint(1, 265), random.randint(1, 265)
        start = dt.datetime(2023, 1, 1) + dt.timedelta(minutes=random.randint(0, 60 * 24 * 30))
        total = 3 + 2.5 * d + 0.7 * pax + 0.01 * pu - 0.02 * do + 4 * rate
        if not exact_linear:
            total += random.gauss(0, 1)
        rows.append(trip(trip_distance=d, passenger_count=pax, RatecodeID=rate, PULocationID=pu, DOLocationID=do,
                         tpep_pickup_datetime=start, tpep_dropoff_datetime=start + dt.timedelta(minutes=15),
                         total_amount=total))
    rows.append(trip(passenger_count=None))  # incomplete row: excluded from the split
    return trips_df(spark, rows)


def test_split_has_exact_test_size_and_ignores_partitioning(spark):
    feats = ops.fare_features(_clean(spark))
    a = ops.split_train_test(feats)
    n = ops.complete_rows(feats).count()
    assert a.filter("is_test").count() == math.ceil(0.2 * n)
    b = ops.split_train_test(feats.repartition(5))
    key = lambda r: tuple(r)
    assert sorted(a.filter("is_test").collect(), key=key) == sorted(b.filter("is_test").collect(), key=key)


def test_split_with_repeated_rows_is_exact(spark):
    base = ops.fare_features(_clean(spark, 20))
    feats = base
    for _ in range(4):
        feats = feats.unionByName(base.limit(3))
    n = ops.complete_rows(feats).count()
    assert ops.split_train_test(feats).filter("is_test").count() == math.ceil(0.2 * n)


def test_scaler_uses_population_deviation(spark):
    split = spark.createDataFrame([(1.0, False), (3.0, False), (10.0, True)], "trip_distance double, is_test boolean")
    scaler = ops.fit_scaler(split, ["trip_distance"])
    out = [r.trip_distance_scaled for r in ops.standardize(split, scaler).collect()]
    assert out[:2] == [-1.0, 1.0] and out[2] == 8.0


def test_exact_linear_label_gives_near_zero_rmse(spark):
    run = train_from_clean(_clean(spark, exact_linear=True))
    rmse = ops.rmse_report(run.scored(), run.n_train).collect()[0]
    assert rmse.rmse < 1e-8 and rmse.passed


def test_least_squares_matches_numpy(spark):
    run = train_from_clean(_clean(spark))
    train = run.assembled.filter(~F.col("is_test")).collect()
    x = np.array([r.features for r in train])
    y = np.array([r.label for r in train])
    coef, *_ = np.linalg.lstsq(np.column_stack([np.ones(len(x)), x]), y, rcond=None)
    got = [r.coefficient for r in ops.coefficients(run.model).collect()]
    assert np.allclose(got, coef, rtol=1e-6, atol=1e-8)
    iterative = train_from_clean(_clean(spark), iterative=True)
    mse = lambda m: float(np.mean((y - m.intercept - x @ m.coefficients.toArray()) ** 2))
    assert mse(iterative.model) <= mse(run.model) * (1 + 1e-6)


def test_gate_fails_at_or_above_threshold(spark):
    scored = spark.createDataFrame([([0.0], 20.0, 10.0)], "features array<double>, Actual double, Predicted double")
    assert ops.rmse_report(scored, 1).collect()[0].passed is False
    errors = ops.error_by_rate_code(
        spark.createDataFrame([([0.0, 0.0, 0.0, 0.0, 1.0, 1.0, 1.0], 2.0, 1.0)], "features array<double>, Actual double, Predicted double")
    ).collect()
    assert errors[0].RatecodeID == 1.0 and errors[0].rmse == 1.0


def test_iterative_fit_meets_the_training_error_bound(spark):
    run = train_from_clean(_clean(spark))
    best = ops.training_mse(run.model, run.assembled)
    model = ops.fit_fare_model_within(run.assembled)
    assert ops.training_mse(model, run.assembled) <= best * (1 + 1e-6)
