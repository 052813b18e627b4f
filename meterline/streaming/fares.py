"""Score arriving trips with a saved fare model."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from meterline.operators.cleaning import rate_ruled_trips
from meterline.operators.model import FEATURE_COLUMNS, LABEL, fare_values, finite_rows, monthly_features
from meterline.schemas import PICKUP

SHOWN = ["source_month", PICKUP, "PULocationID", "DOLocationID", "RatecodeID", "passenger_count", "trip_distance"]


def save_fare_model(clean: DataFrame, path: str) -> str | None:
    """Fit the fare model on the earliest month of clean trips and save it; returns the month, or null without trips."""
    month = clean.agg(F.min("source_month")).first()[0]
    rows = finite_rows(monthly_features(clean.filter(F.col("source_month") == F.lit(month))))
    if month is None or rows.isEmpty():
        return None
    assemble = VectorAssembler(inputCols=FEATURE_COLUMNS, outputCol="_features")
    fit = LinearRegression(featuresCol="_features", labelCol=LABEL, predictionCol="Predicted", solver="normal")
    Pipeline(stages=[assemble, fit]).fit(rows).write().save(path)
    return month


def stream_fare_predictions(stream: DataFrame, model_path: str, after: str, out_dir: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Actual and predicted total of every arriving trip of the months after ``after`` that passes the rate rules.

    The model is read from ``model_path`` and never changes.  Each trip is written exactly once, also across restarts.
    """
    model = PipelineModel.load(model_path)
    values = dict(zip([*FEATURE_COLUMNS, LABEL], fare_values(), strict=True))
    ruled = rate_ruled_trips(stream.filter(F.col("source_month") > after))
    added = {c: values[c] for c in FEATURE_COLUMNS if c not in stream.columns}
    # A label that is no number is shown as it is, so only the features must be finite.
    complete = finite_rows(ruled.select(*SHOWN, F.col(LABEL).alias("Actual"), *[v.alias(c) for c, v in added.items()], F.lit(0.0).alias(LABEL)))
    scored = model.transform(complete).select(*SHOWN, "Actual", "Predicted")
    writer = scored.writeStream.format("parquet").option("path", out_dir).option("checkpointLocation", checkpoint).outputMode("append")
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()


__all__ = ["save_fare_model", "stream_fare_predictions"]
