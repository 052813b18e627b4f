"""The fare model: features, a reproducible split, scaling, MLlib least squares.

Everything runs as Spark jobs: the split is an exact order statistic over a
seeded row hash (no driver-side shuffle of positions), the scaler statistics
are one aggregate, and MLlib's normal-equation solver sums the 8 x 8 Gram
matrix across tasks, so no step holds the training rows in one place.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.functions.time import weekday_monday0
from meterline.operators.keys import assign_dense_ids
from meterline.operators.quantiles import exact_quantile_by
from meterline.schemas import PICKUP
from meterline.sources.constant import constant_frame

# Model inputs, in the order of the fare feature table.
FEATURE_COLUMNS = [
    "trip_distance",
    "RatecodeID",
    "PULocationID",
    "DOLocationID",
    "passenger_count",
    "pickup_hour",
    "day_of_week",
]
LABEL = "total_amount"
# Columns that are z-scored, in assembly order.
SCALED_COLUMNS = ["trip_distance", "passenger_count", "pickup_hour", "day_of_week"]
# Columns used as plain numbers after the scaled ones.
PLAIN_COLUMNS = ["RatecodeID", "PULocationID", "DOLocationID"]
TERMS = ["intercept", *SCALED_COLUMNS, *PLAIN_COLUMNS]


def fare_values() -> list[Column]:
    """The seven features and the label, as columns over trip rows."""
    return [
        F.col("trip_distance").cast("double"),
        F.col("RatecodeID").cast("double"),
        F.col("PULocationID").cast("long"),
        F.col("DOLocationID").cast("long"),
        F.col("passenger_count").cast("double"),
        F.hour(PICKUP).cast("int").alias("pickup_hour"),
        weekday_monday0(PICKUP).cast("int").alias("day_of_week"),
        F.col(LABEL).cast("double"),
    ]


def fare_features(clean: DataFrame) -> DataFrame:
    """The seven features and the label of each clean trip; nothing scaled or dropped."""
    return clean.select(*fare_values())


def monthly_features(clean: DataFrame) -> DataFrame:
    """The same with each trip's ``source_month``."""
    return clean.select("source_month", *fare_values())


def finite_rows(features: DataFrame) -> DataFrame:
    """Feature rows whose features and label are neither null, NaN nor infinite."""
    every = F.lit(True)
    for c in [*FEATURE_COLUMNS, LABEL]:
        value = F.col(c).cast("double")
        every = every & value.isNotNull() & ~F.isnan(value) & (F.abs(value) < float("inf"))
    return features.filter(every)


def complete_rows(features: DataFrame) -> DataFrame:
    """Feature rows with no null among the features and the label."""
    cond = F.lit(True)
    for c in [*FEATURE_COLUMNS, LABEL]:
        cond = cond & F.col(c).isNotNull()
    return features.filter(cond)


def _flag_smallest(
    df: DataFrame, seeds: list[int], columns: list[str], fraction: float | None = None, m: int | None = None
) -> tuple[DataFrame, int, int]:
    """``df`` with ``is_test`` on its smallest rows by seeded row hashes; returns ``(rows, n, flagged)``.

    The number flagged is ``ceil(fraction * n)`` (or ``m`` when given).
    Rows are ranked by ``xxhash64(seed, row)``; rows tied on one hash are
    ranked by the next seed's hash, and rows tied on every hash are copies
    of one row, numbered densely in place.  The chosen set depends only on
    the rows, never on partitioning or order.
    """
    if m is not None and m <= 0:
        return df.withColumn("is_test", F.lit(False)), -1, 0
    if not seeds:
        numbered = assign_dense_ids(df, start=0, id_column="_i")
        return numbered.withColumn("is_test", F.col("_i") < m).drop("_i"), -1, m
    hashed = df.withColumn("_h", F.xxhash64(F.lit(seeds[0]), *[F.col(c) for c in columns]))
    stats = exact_quantile_by(hashed, "_h", fraction if fraction is not None else 0.5, rank=m).collect()
    if not stats:
        return df.withColumn("is_test", F.lit(False)), 0, 0
    row = stats[0]
    n, k = row["n_rows"], row["k"]
    cut, below, equal = row["cutoff"], row["n_below"], row["n_equal"]
    if below + equal == k:
        return hashed.withColumn("is_test", F.col("_h") <= F.lit(cut)).drop("_h"), n, k
    rest = hashed.filter(F.col("_h") != F.lit(cut)).withColumn("is_test", F.col("_h") < F.lit(cut)).drop("_h")
    tied = hashed.filter(F.col("_h") == F.lit(cut)).drop("_h")
    flagged, _, _ = _flag_smallest(tied, seeds[1:], columns, m=k - below)
    return rest.unionByName(flagged), n, k


def split_with_sizes(features: DataFrame, test_fraction: float = 0.2, seed: int = 42) -> tuple[DataFrame, int, int]:
    """:func:`split_train_test` plus the training and test row counts, known without another pass."""
    columns = [*FEATURE_COLUMNS, LABEL]
    rows, n, n_test = _flag_smallest(complete_rows(features), [seed, seed + 1], columns, fraction=test_fraction)
    return rows.select(*columns, "is_test"), max(n - n_test, 0), n_test


def split_train_test(features: DataFrame, test_fraction: float = 0.2, seed: int = 42) -> DataFrame:
    """Complete feature rows with ``is_test``: exactly ``ceil(test_fraction * n)`` test rows.

    Unstratified and reproducible: the same rows give the same split on any
    cluster layout.
    """
    return split_with_sizes(features, test_fraction, seed)[0]


@dataclass(frozen=True)
class Scaler:
    """Training means and population standard deviations (0 replaced by 1)."""

    means: dict[str, float]
    scales: dict[str, float]


def fit_scaler(split: DataFrame, columns: list[str] = SCALED_COLUMNS) -> Scaler:
    """Mean and population standard deviation of ``columns`` over training rows (one aggregate)."""
    train = split.filter(~F.col("is_test"))
    aggs = []
    for c in columns:
        aggs += [F.avg(c).alias(f"m_{c}"), F.stddev_pop(c).alias(f"s_{c}")]
    row = train.agg(*aggs).collect()[0]
    means = {c: float(row[f"m_{c}"]) if row[f"m_{c}"] is not None else 0.0 for c in columns}
    scales = {}
    for c in columns:
        s = row[f"s_{c}"]
        scales[c] = 1.0 if s is None or s == 0 or math.isnan(s) else float(s)
    return Scaler(means, scales)


def standardize(split: DataFrame, scaler: Scaler) -> DataFrame:
    """Add ``<column>_scaled = (value - mean) / scale`` for every scaled column."""
    out = split
    for c, mean in scaler.means.items():
        out = out.withColumn(f"{c}_scaled", (F.col(c).cast("double") - F.lit(mean)) / F.lit(scaler.scales[c]))
    return out


def assemble_features(standardized: DataFrame) -> DataFrame:
    """``features`` (four scaled values, then rate code and both zone ids), ``label``, ``is_test``."""
    parts = [F.col(f"{c}_scaled") for c in SCALED_COLUMNS] + [F.col(c).cast("double") for c in PLAIN_COLUMNS]
    return standardized.select(
        F.array(*parts).alias("features"), F.col(LABEL).alias("label"), F.col("is_test")
    )


def fit_fare_model(assembled: DataFrame, iterative: bool = False, tolerance: float = 1e-12) -> LinearRegressionModel:
    """Ordinary least squares with intercept and no regularisation on training rows.

    The default solves the normal equations (one distributed pass for the
    Gram matrix); ``iterative=True`` runs L-BFGS until the relative change of
    the loss falls below ``tolerance``.
    """
    train = assembled.filter(~F.col("is_test")).select(
        array_to_vector("features").alias("features"), "label"
    )
    lr = LinearRegression(
        featuresCol="features",
        labelCol="label",
        fitIntercept=True,
        regParam=0.0,
        elasticNetParam=0.0,
        solver="l-bfgs" if iterative else "normal",
        standardization=True,
        maxIter=1000 if iterative else 100,
        tol=tolerance if iterative else 1e-6,
    )
    return lr.fit(train)


def training_mse(model: LinearRegressionModel, assembled: DataFrame) -> float:
    """Mean squared error of ``model`` over the training rows (one aggregate)."""
    train = assembled.filter(~F.col("is_test")).select(array_to_vector("features").alias("_vec"), "label")
    scored = model.setFeaturesCol("_vec").setPredictionCol("_p").transform(train)
    err = F.col("label") - F.col("_p")
    value = scored.agg(F.avg(err * err)).collect()[0][0]
    model.setFeaturesCol("features").setPredictionCol("prediction")
    return float(value) if value is not None else float("nan")


def fit_fare_model_within(
    assembled: DataFrame, relative_gap: float = 1e-6, attempts: int = 4, minimum_mse: float | None = None
) -> LinearRegressionModel:
    """An iterative (L-BFGS) least-squares fit whose training MSE is within ``relative_gap`` of the minimum.

    The minimum is the normal-equation solution's training MSE (computed
    here unless given).  While the iterative fit misses the bound, it is
    refitted with a hundred times tighter tolerance.  Raises ``RuntimeError``
    when no attempt reaches it.
    """
    best = minimum_mse if minimum_mse is not None else training_mse(fit_fare_model(assembled), assembled)
    tolerance = 1e-12
    model = fit_fare_model(assembled, iterative=True, tolerance=tolerance)
    for attempt in range(attempts):
        # Without training rows the error is not a number, and there is nothing to miss.
        if not training_mse(model, assembled) > best * (1 + relative_gap) + 1e-300:
            return model
        if attempt < attempts - 1:
            tolerance /= 100
            model = fit_fare_model(assembled, iterative=True, tolerance=tolerance)
    raise RuntimeError(f"the iterative fit stays more than {relative_gap:g} above the least training error")


def coefficients(model: LinearRegressionModel) -> DataFrame:
    """Eight rows ``term, coefficient``: the intercept, then the features in assembly order."""
    values = [float(model.intercept), *[float(x) for x in model.coefficients.toArray()]]
    spark = SparkSession.active()
    return constant_frame(spark, list(zip(TERMS, values)), "term string, coefficient double")


def predict_fares(model: LinearRegressionModel, assembled: DataFrame) -> DataFrame:
    """Score the test rows: ``features, Actual, Predicted``; predictions are not clamped."""
    test = assembled.filter(F.col("is_test")).select(
        "features", array_to_vector("features").alias("_vec"), F.col("label").alias("Actual")
    )
    scored = model.setFeaturesCol("_vec").setPredictionCol("Predicted").transform(test)
    return scored.select("features", "Actual", "Predicted")


def rmse_report(scored: DataFrame, n_train: int, max_rmse: float = 10.0) -> DataFrame:
    """One row: ``n_train, n_test, rmse, passed`` (``passed`` when ``rmse < max_rmse``)."""
    err = F.col("Actual") - F.col("Predicted")
    return scored.agg(
        F.count("*").alias("n_test"), F.sqrt(F.avg(err * err)).alias("rmse")
    ).select(
        F.lit(n_train).cast("long").alias("n_train"),
        "n_test",
        "rmse",
        F.coalesce(F.col("rmse") < F.lit(max_rmse), F.lit(False)).alias("passed"),
    )


def error_by_rate_code(scored: DataFrame) -> DataFrame:
    """Test RMSE per rate code (the fifth, unscaled feature)."""
    err = F.col("Actual") - F.col("Predicted")
    return scored.groupBy(F.element_at("features", 5).alias("RatecodeID")).agg(
        F.count("*").alias("n_test_rows"), F.sqrt(F.avg(err * err)).alias("rmse")
    )


__all__ = [
    "FEATURE_COLUMNS",
    "LABEL",
    "Scaler",
    "TERMS",
    "assemble_features",
    "coefficients",
    "complete_rows",
    "error_by_rate_code",
    "fare_features",
    "fare_values",
    "finite_rows",
    "fit_fare_model",
    "fit_fare_model_within",
    "fit_scaler",
    "monthly_features",
    "predict_fares",
    "rmse_report",
    "split_train_test",
    "split_with_sizes",
    "standardize",
    "training_mse",
]
