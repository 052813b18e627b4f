"""Streaming jobs over trip files arriving in a folder.

Progress lives in each query's checkpoint folder, so a stopped job resumes
where it stopped: the file source records which files were read, the
Parquet file sink commits each micro-batch exactly once, and aggregation
state (running counts) is kept in the state store.  Counts use no watermark
on purpose: a late row, however late, still counts in its own hour, and the
state holds one row per hour or zone, a size set by the calendar and the
zone list rather than by the number of trips.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from meterline.functions.labels import location_label
from meterline.functions.time import hour_floor
from meterline.operators.cleaning import filter_valid_trips, rate_ruled_trips
from meterline.operators.profiling import late_trips
from meterline.operators.star import dim_location
from meterline.schemas import PICKUP
from meterline.sources.trips import check_delivered_files, conform_raw_trips
from meterline.workspace import join_path


def read_trip_stream(
    spark: SparkSession, files: str, base_path: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A stream of raw trip rows from Parquet files matching ``files`` (a folder or a glob).

    The schema is taken from the files already present and checked before
    the stream starts, so a file set without the required columns fails
    early.
    """
    check_delivered_files(spark, files)
    schema = spark.read.parquet(files).schema
    reader = spark.readStream.schema(schema)
    if base_path:
        reader = reader.option("basePath", base_path)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return conform_raw_trips(reader.parquet(files))


def stream_clean_trips(stream: DataFrame, out_dir: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Validate arriving rows and apply the rate rules; append survivors to Parquet exactly once."""
    writer = (
        rate_ruled_trips(stream)
        .writeStream.format("parquet")
        .option("path", out_dir)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def _overwrite_each_batch(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        # Complete mode hands over the whole (small) result; overwriting makes a replayed batch harmless.
        batch.write.mode("overwrite").parquet(path)

    return write


def stream_hourly_pickups(stream: DataFrame, out_dir: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Running count of valid trips per wall-clock pickup hour."""
    counts = (
        filter_valid_trips(stream)
        .groupBy(hour_floor(PICKUP).alias("hour_start"))
        .agg(F.count("*").alias("trip_count"))
    )
    writer = (
        counts.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_overwrite_each_batch(out_dir))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def stream_zone_counts(
    stream: DataFrame, zones: DataFrame, out_dir: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Running count of rate-ruled trips per pickup (zone, borough) text.

    Arriving rows meet the zone lookup in a stream-static broadcast join
    (the lookup has one row per zone).
    """
    names = F.broadcast(
        dim_location(zones).select(
            F.col("location_id").cast("long").alias("PULocationID"), "zone", "borough"
        )
    )
    counts = (
        rate_ruled_trips(stream)
        .join(names, "PULocationID", "inner")
        .groupBy("zone", "borough")
        .agg(F.count("*").alias("trip_count"))
    )
    writer = (
        counts.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_overwrite_each_batch(out_dir))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def stream_late_trips(stream: DataFrame, out_dir: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Running count of rows whose wall-clock pickup month differs from their file's month.

    The state holds one row per (file month, pickup month) pair seen, a size
    set by the calendar, so no watermark is needed and no late row is lost.
    """
    counts = late_trips(stream)
    writer = (
        counts.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_overwrite_each_batch(out_dir))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def stream_monthly_load(
    stream: DataFrame,
    zones: DataFrame,
    work_dir: str,
    checkpoint: str,
    available_now: bool = True,
    read_months: Callable[[list[str]], DataFrame] | None = None,
) -> StreamingQuery:
    """Clean each arriving monthly file with its own cutoff and load it into the warehouse.

    Each micro-batch holds whole files; its months are cleaned (approximate
    cutoff per month), written as clean trips replacing those months, and
    loaded: new hours only, the months' facts replaced.  A replayed batch
    repeats exactly these replacing writes, so nothing is duplicated.

    A month may arrive in several files over several batches.  ``read_months``
    then returns the rows to load for the given months, for instance those of each
    month's newest delivery; the batch only says which months to load again.
    Without it, a batch must hold whole months, each delivered once.
    """
    from meterline.plans.cleaning import read_clean_trips, run_cleaning
    from meterline.plans.warehouse import Warehouse

    spark = stream.sparkSession
    clean_dir = join_path(work_dir, "clean")
    wh = Warehouse(spark, join_path(work_dir, "star"))
    wh.create_if_absent()
    wh.seed_codes()
    wh.load_zones(zones)

    def load_batch(batch: DataFrame, batch_id: int) -> None:
        months = [r[0] for r in batch.select("source_month").distinct().collect()]
        if not months:
            return
        run_cleaning(spark, read_months(months) if read_months else batch, clean_dir, exact=False)
        clean = read_clean_trips(spark, clean_dir).filter(F.col("source_month").isin(months))
        wh.load_months(clean, delivered=[m for m in months if m is not None])

    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(load_batch)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def with_location_label(counts: DataFrame) -> DataFrame:
    """Add ``location_full`` to stored zone counts."""
    return counts.withColumn("location_full", location_label("zone", "borough"))


__all__ = [
    "read_trip_stream",
    "stream_clean_trips",
    "stream_hourly_pickups",
    "stream_late_trips",
    "stream_monthly_load",
    "stream_zone_counts",
    "with_location_label",
]
