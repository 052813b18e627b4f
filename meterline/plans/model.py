"""Fare model jobs: each step of features -> split -> scale -> assemble -> fit -> score."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import DataFrame, SparkSession

from meterline.operators import model as ops
from meterline.plans.cleaning import exact_clean_trips
from meterline.sources.constant import constant_frame

@dataclass
class FareModelRun:
    """Intermediate tables and the fitted model of one training run."""

    split: DataFrame
    scaler: ops.Scaler
    assembled: DataFrame
    model: LinearRegressionModel
    n_train: int
    n_test: int

    def scored(self) -> DataFrame:
        return ops.predict_fares(self.model, self.assembled)


def train_from_clean(clean: DataFrame, iterative: bool = False, seed: int = 42) -> FareModelRun:
    """Split, scale, assemble and fit on the given clean trips.

    The feature rows are read about six times (split size, two passes of
    the split's order statistic, scaler, fit, scoring), so they are persisted
    to memory and disk once; a lost block is recomputed from its lineage.
    """
    features = ops.fare_features(clean).persist(StorageLevel.MEMORY_AND_DISK)
    split, n_train, n_test = ops.split_with_sizes(features, 0.2, seed)
    scaler = ops.fit_scaler(split)
    assembled = ops.assemble_features(ops.standardize(split, scaler))
    model = ops.fit_fare_model(assembled, iterative=iterative)
    return FareModelRun(split, scaler, assembled, model, n_train, n_test)


def fare_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The seven fare-model features and the total-amount label of each clean trip."""
    return ops.fare_features(exact_clean_trips(spark, tables_dir))


def split_train_test(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Complete feature rows with is_test: exactly ceil(0.2 n) test rows, reproducible with seed 42."""
    return ops.split_train_test(fare_features(spark, tables_dir))


def standardize_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The split rows with four z-scored columns (training mean, population deviation)."""
    split = split_train_test(spark, tables_dir)
    return ops.standardize(split, ops.fit_scaler(split))


def assemble_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each row's model input vector, label and is_test."""
    return ops.assemble_features(standardize_features(spark, tables_dir))


def train_fare_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Least-squares coefficients (intercept first) of the fare model on the training rows."""
    run = train_from_clean(exact_clean_trips(spark, tables_dir))
    return ops.coefficients(run.model)


def fit_fare_model_iterative(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same least-squares model reached by L-BFGS, checked to be within 1e-6 of the minimum training MSE."""
    run = train_from_clean(exact_clean_trips(spark, tables_dir))
    minimum = ops.training_mse(run.model, run.assembled)
    return ops.coefficients(ops.fit_fare_model_within(run.assembled, minimum_mse=minimum))


def predict_fares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test rows' features, actual total and unclamped prediction."""
    return train_from_clean(exact_clean_trips(spark, tables_dir)).scored()


def evaluate_fare_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train and test the fare model from stored clean trips; RMSE and whether it is below 10.

    The cleaning job runs first and the model reads its stored clean trips
    (not the warehouse).  The RMSE is logged to four decimals with the gate
    outcome and five test predictions; a failed gate is reported, not raised.
    """
    from meterline.plans.cleaning import read_clean_trips, run_cleaning
    from meterline.plans.inputs import raw_trips
    from meterline.workspace import join_path, new_work_dir

    clean_dir = join_path(new_work_dir(spark, "model"), "clean")
    run_cleaning(spark, raw_trips(spark, tables_dir), clean_dir, exact=True)
    run = train_from_clean(read_clean_trips(spark, clean_dir))
    scored = run.scored()
    report = ops.rmse_report(scored, run.n_train)
    row = report.collect()[0]
    if row.rmse is not None:
        print(f"fare model test RMSE {row.rmse:.4f} ({'passes' if row.passed else 'fails'} the < 10 gate)")
    for sample in scored.select("Actual", "Predicted").limit(5).collect():
        print(f"actual {sample.Actual:.2f} predicted {sample.Predicted:.4f}")
    return constant_frame(spark, [tuple(row)], report.schema)


def fare_prediction_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five test rows' actual total beside the prediction."""
    return predict_fares(spark, tables_dir).select("Actual", "Predicted").limit(5)


def fare_error_by_rate_code(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test RMSE of the fare model per rate code."""
    return ops.error_by_rate_code(predict_fares(spark, tables_dir))
