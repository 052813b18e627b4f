"""Spot trips that the monthly file before already held."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from meterline.schemas import RAW_NAMES
from meterline.sources.constant import constant_frame
from meterline.sources.parquet import delete_own_folder, read_table, stored_partitions, write_replacing, write_replacing_partitions
from meterline.workspace import exists, join_path, new_work_dir

SAME = [c for c in RAW_NAMES if c != "source_month"]


def _in_several_months(trips: DataFrame, months: list[str], folder: str) -> DataFrame:
    """The rows of ``trips`` that may occur in more than one of ``months``, stored below ``folder``.

    All trips are compared by a hash, so no whole trip is shuffled; different trips that share a hash are left to the
    caller.  The hashes found are stored, so Spark knows their size when it chooses how to join them.
    """
    spark, hashed = trips.sparkSession, trips.withColumn("_hash", F.xxhash64("trip"))
    place = F.array_position(F.lit(months), F.col("source_month"))
    spread = hashed.groupBy("_hash").agg(F.min(place).alias("_first"), F.max(place).alias("_last")).filter("_first < _last")
    write_replacing(spread.select("_hash"), join_path(folder, "hashes"))
    hashes = spark.read.schema("_hash bigint").parquet(join_path(folder, "hashes"))
    write_replacing(hashed.join(hashes, "_hash", "left_semi").select(*trips.columns), join_path(folder, "trips"))
    return read_table(spark, join_path(folder, "trips"), trips.schema)


def stream_repeated_trips(stream: DataFrame, work_dir: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Write to ``<work_dir>/repeated`` each arriving trip that the month which arrived directly before it already held.

    Months arrive one after the other, in any batches.  The rows of the current month and the one before are kept in
    ``<work_dir>/arrived``; those of older months are replaced by an empty mark.  Everything that a batch
    writes lies under the batch's number, so a batch that runs again after a stop replaces its own rows.
    """
    spark = stream.sparkSession
    arrived, repeated = join_path(work_dir, "arrived"), join_path(work_dir, "repeated")
    columns = stream.select(*RAW_NAMES)
    kept = f"trip {columns.select(F.struct(*SAME)).schema[0].dataType.simpleString()}, source_month string, batch bigint"

    def take(batch: DataFrame, batch_id: int) -> None:
        # The batch is read only here; all that follows reads what was stored.
        rows = batch.select(F.struct(*SAME).alias("trip"), "source_month", F.lit(batch_id).cast("long").alias("batch"))
        write_replacing_partitions(rows, arrived, ["source_month", "batch"])
        seen = spark.read.schema(kept).parquet(arrived)
        parts = [(month, int(number)) for month, number in stored_partitions(seen, ["source_month", "batch"])]
        months = sorted(m for m, number in parts if number == batch_id)
        if not months:
            return
        known = sorted({m for m, _ in parts})
        pairs = [(known[known.index(m) - 1], m) for m in months if known.index(m)]
        if pairs:
            write_repeated(seen, batch_id, pairs)
        oldest = known[max(known.index(months[0]) - 1, 0)]
        forgotten = [(m, b) for m, b in parts if m < oldest]
        if forgotten:
            marks = constant_frame(spark, forgotten, "source_month string, batch bigint").select(F.lit(None).cast(seen.schema["trip"].dataType).alias("trip"), "source_month", "batch")
            write_replacing_partitions(marks, arrived, ["source_month", "batch"])

    def write_repeated(seen: DataFrame, batch_id: int, pairs: list[tuple[str, str]]) -> None:
        earlier, new = F.col("source_month").isin([p for p, _ in pairs]), F.col("batch") == batch_id
        compared = seen.filter(F.col("trip").isNotNull() & (earlier | new))
        staging = new_work_dir(spark, "repeated-trips")
        try:
            shared = _in_several_months(compared, sorted({m for pair in pairs for m in pair}), staging)
            before = constant_frame(spark, pairs, "previous_month string, source_month string")
            held = shared.filter(earlier).select("trip", F.col("source_month").alias("previous_month")).distinct()
            found = shared.filter(new).join(F.broadcast(before), "source_month").join(held, ["trip", "previous_month"], "left_semi")
            write_replacing_partitions(found.select("trip.*", "source_month", "previous_month", "batch"), repeated, ["batch"])
        finally:
            delete_own_folder(spark, staging)

    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(take)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()


def read_repeated_trips(like: DataFrame, work_dir: str) -> DataFrame:
    """What :func:`stream_repeated_trips` found so far; ``like`` has the columns of the trips."""
    spark, path = like.sparkSession, join_path(work_dir, "repeated")
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in like.select(*RAW_NAMES).schema) + ", previous_month string"
    if not exists(spark, path):
        return constant_frame(spark, [], schema)
    return spark.read.schema(schema).parquet(path).drop("batch")


__all__ = ["read_repeated_trips", "stream_repeated_trips"]
