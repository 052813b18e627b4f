"""Streaming jobs over a folder of tables: the trip file is read as a stream to completion."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.operators.cleaning import rate_ruled_trips
from meterline.plans.cleaning import exact_clean_trips
from meterline.plans.inputs import raw_trips, zone_lookup
from meterline.sources.constant import constant_frame
from meterline.sources.trips import read_raw_trips
from meterline.streaming import fares, redelivered
from meterline.streaming import trips as st
from meterline.workspace import join_path, new_work_dir


def _trip_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    # The file source needs a folder as its base; the glob matches the one trip file.
    return st.read_trip_stream(
        spark, join_path(tables_dir, "yellow_trips.parque[t]"), base_path=tables_dir
    )


def _finish(query) -> None:
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query failed: {error}")


def stream_clean_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate arriving trip rows and apply the rate rules; each survivor is written once."""
    work = new_work_dir(spark, "stream-clean")
    out = join_path(work, "out")
    stream = _trip_stream(spark, tables_dir)
    _finish(st.stream_clean_trips(stream, out, join_path(work, "checkpoint")))
    return spark.read.schema(rate_ruled_trips(stream).schema).parquet(out)


def stream_hourly_pickups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running count of valid trips per wall-clock pickup hour, late rows included."""
    work = new_work_dir(spark, "stream-hours")
    out = join_path(work, "out")
    _finish(st.stream_hourly_pickups(_trip_stream(spark, tables_dir), out, join_path(work, "checkpoint")))
    return spark.read.schema("hour_start timestamp_ntz, trip_count bigint").parquet(out)


def stream_zone_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running count of rate-ruled trips per pickup zone name and borough."""
    work = new_work_dir(spark, "stream-zones")
    out = join_path(work, "out")
    zones = zone_lookup(spark, tables_dir)
    _finish(st.stream_zone_counts(_trip_stream(spark, tables_dir), zones, out, join_path(work, "checkpoint")))
    counts = spark.read.schema("zone string, borough string, trip_count bigint").parquet(out)
    return st.with_location_label(counts)


def stream_late_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running count of rows per file month and differing pickup month, as files arrive."""
    work = new_work_dir(spark, "stream-late")
    out = join_path(work, "out")
    _finish(st.stream_late_trips(_trip_stream(spark, tables_dir), out, join_path(work, "checkpoint")))
    return spark.read.schema("source_month string, pickup_month string, trip_count bigint").parquet(out)


def stream_monthly_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean each arriving monthly file with its own cutoff and load it into a warehouse."""
    from meterline.plans.warehouse import Warehouse

    work = new_work_dir(spark, "stream-load")
    zones = zone_lookup(spark, tables_dir)
    stream = _trip_stream(spark, tables_dir)
    trips = join_path(tables_dir, "yellow_trips.parquet")
    delivered = lambda months: read_raw_trips(spark, trips, newest_only=True).filter(F.col("source_month").isin(months))
    _finish(st.stream_monthly_load(stream, zones, work, join_path(work, "checkpoint"), read_months=delivered))
    return Warehouse(spark, join_path(work, "star")).table("fact_trips")


def stream_fare_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Actual and predicted total of each trip of later months, by a model saved from the first month."""
    work = new_work_dir(spark, "stream-fares")
    model, out = join_path(work, "model"), join_path(work, "out")
    month = fares.save_fare_model(exact_clean_trips(spark, tables_dir), model)
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in raw_trips(spark, tables_dir).select(*fares.SHOWN).schema) + ", Actual double, Predicted double"
    if month is None:
        return constant_frame(spark, [], schema)
    _finish(fares.stream_fare_predictions(_trip_stream(spark, tables_dir), model, month, out, join_path(work, "checkpoint")))
    return spark.read.schema(schema).parquet(out)


def stream_repeated_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips that the month before already held, as the months arrive."""
    work = new_work_dir(spark, "stream-repeated")
    _finish(redelivered.stream_repeated_trips(_trip_stream(spark, tables_dir), work, join_path(work, "checkpoint")))
    return redelivered.read_repeated_trips(raw_trips(spark, tables_dir), work)
