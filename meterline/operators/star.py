"""Star schema builders: the hour, zone and code dimensions and the fact rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.functions.numeric import round_to_int
from meterline.functions.time import hour_key, is_weekend, weekday_sunday1
from meterline.schemas import (
    DIM_DATETIME_SCHEMA,
    DIM_PAYMENT_TYPE_SCHEMA,
    DIM_RATE_CODE_SCHEMA,
    DROPOFF,
    FACT_MAPPING,
    PAYMENT_TYPES,
    PICKUP,
    RATE_CODES,
)
from meterline.sources.constant import constant_frame


def dim_rate_code(spark: SparkSession) -> DataFrame:
    """The seven rate codes and their descriptions."""
    return constant_frame(spark, RATE_CODES, DIM_RATE_CODE_SCHEMA)


def dim_payment_type(spark: SparkSession) -> DataFrame:
    """The six payment type codes and their descriptions."""
    return constant_frame(spark, PAYMENT_TYPES, DIM_PAYMENT_TYPE_SCHEMA)


def dim_location(zones: DataFrame) -> DataFrame:
    """Zone lookup rows as ``dim_location``; text is kept byte for byte."""
    return zones.select(
        F.col("LocationID").cast("int").alias("location_id"),
        F.col("Borough").alias("borough"),
        F.col("Zone").alias("zone"),
        F.col("service_zone").alias("service_zone"),
    )


def trip_hours(clean: DataFrame) -> DataFrame:
    """Distinct wall-clock hours in which a trip starts or ends (``timestamp_value``).

    Both times come from one scan (``explode`` of a two-element array) and
    collapse to distinct hours in a partial aggregate before the shuffle.
    Asking for the hours' counts keeps Spark from leaving this step to a later
    one that drops repeated keys, which would sort every trip.
    """
    times = clean.select(F.explode(F.array(F.col(PICKUP), F.col(DROPOFF))).alias("_ts")).filter(F.col("_ts").isNotNull())
    hours = times.groupBy(F.col("_ts").cast("date").alias("_day"), F.hour("_ts").alias("_hour")).count().filter("count > 0")
    day = F.col("_day")
    start = F.make_timestamp_ntz(F.year(day), F.month(day), F.dayofmonth(day), F.col("_hour"), F.lit(0), F.lit(0))
    return hours.select(start.alias("timestamp_value"))


def hour_rows(hours: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Calendar fields of each hour start in ``timestamp_value``; ``keep`` names columns carried along."""
    ts = F.col("timestamp_value")
    return hours.select(
        hour_key(ts).alias("datetime_id"),
        ts.alias("timestamp_value"),
        F.year(ts).alias("year"),
        F.month(ts).alias("month"),
        F.dayofmonth(ts).alias("day"),
        F.hour(ts).alias("hour"),
        weekday_sunday1(ts).alias("weekday"),
        is_weekend(ts).alias("is_weekend"),
        *[F.col(c) for c in keep],
    )


def dim_datetime(clean: DataFrame) -> DataFrame:
    """The hour dimension: one row per distinct hour with a trip event, with calendar fields."""
    out = hour_rows(trip_hours(clean))
    return out.select(*[F.col(f.name).cast(f.dataType) for f in DIM_DATETIME_SCHEMA.fields])


def fact_columns(clean: DataFrame) -> list:
    """The fact column expressions: hour keys, renamed codes rounded half to even, measures."""
    out = []
    for source, fact, dtype in FACT_MAPPING:
        if source in (PICKUP, DROPOFF):
            out.append(hour_key(source).alias(fact))
        elif dtype.typeName() == "integer":
            out.append(round_to_int(source).alias(fact))
        else:
            out.append(F.col(source).cast(dtype).alias(fact))
    return out


def fact_trips(clean: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One fact row per clean trip; no dimension is looked up.

    ``keep`` names extra clean-trip columns to carry along (for instance
    ``source_month`` to partition the stored facts).
    """
    return clean.select(*fact_columns(clean), *[F.col(c) for c in keep])


def first_months(facts: DataFrame) -> DataFrame:
    """``datetime_id, first_source_month``: the hours that facts use, with the earliest month using each.

    Each pair of hour and month becomes one row first, because Spark finds the least of texts by sorting the rows.
    Asking for the pairs' counts keeps it from joining both steps into one.
    """
    used = F.explode(F.array("pickup_datetime_id", "dropoff_datetime_id")).alias("datetime_id")
    keys = facts.select(used, "source_month").filter(F.col("datetime_id").isNotNull())
    pairs = keys.groupBy("datetime_id", "source_month").count().filter("count > 0")
    return pairs.groupBy("datetime_id").agg(F.min("source_month").alias("first_source_month"))


def insert_if_absent(existing: DataFrame, incoming: DataFrame, key: str, unique: bool = False) -> DataFrame:
    """Rows of ``incoming`` whose key is not in ``existing``, one per key.

    Existing rows always win and are never changed.  Both sides are
    dimension tables, so the anti join is cheap; ``dropDuplicates`` keeps
    one incoming row per new key unless the caller says keys are ``unique``.
    """
    fresh = incoming.filter(F.col(key).isNotNull())
    if not unique:
        fresh = fresh.dropDuplicates([key])
    return fresh.join(existing.select(key), key, "left_anti")


__all__ = [
    "dim_datetime",
    "dim_location",
    "dim_payment_type",
    "dim_rate_code",
    "fact_columns",
    "fact_trips",
    "first_months",
    "hour_rows",
    "insert_if_absent",
    "trip_hours",
]
