"""Dashboard reports over the star schema, and trip-level report variants.

Every grouped report first counts facts by the dimension key in a partial
(map-side) aggregate -- at most one row per zone, zone pair, hour or code per
task -- and only then joins the small dimension.  A hot key such as the
busiest pickup zone therefore collapses before any shuffle, and the joins
touch a few hundred or thousand rows instead of every fact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterline.functions.labels import location_label, route_label
from meterline.functions.time import day_name, hour_floor, wall_clock_minutes_between, weekday_sunday0
from meterline.schemas import DAY_NAMES_MONDAY_FIRST, PICKUP
from meterline.sources.constant import constant_frame


# ---------------------------------------------------------------- payment ---
def payment_detail(fact: DataFrame, dim_payment: DataFrame) -> DataFrame:
    """Every fact's distance, total, tip and payment code with its description.

    The code table has six rows, so it is broadcast.
    """
    return fact.join(F.broadcast(dim_payment), "payment_type_id", "inner").select(
        "trip_distance", "total_amount", "tip_amount", "payment_type_id", "description"
    )


def tip_by_payment_type(detail: DataFrame) -> DataFrame:
    """Per payment description: trips, average tip and total, share of trips with a tip."""
    return detail.groupBy("description").agg(
        F.count("*").alias("trip_count"),
        F.avg("tip_amount").alias("avg_tip_amount"),
        F.avg("total_amount").alias("avg_total_amount"),
        (F.count_if(F.col("tip_amount") > 0) / F.count("*")).cast("double").alias("tipped_share"),
    )


# ------------------------------------------------------------- rate codes ---
def trips_by_rate_code(fact: DataFrame, dim_rate: DataFrame) -> DataFrame:
    """Fact count per rate description, most frequent first (ties by description)."""
    per_code = fact.filter(F.col("rate_code_id").isNotNull()).groupBy("rate_code_id").agg(F.count("*").alias("_n"))
    return (
        per_code.join(F.broadcast(dim_rate), "rate_code_id", "inner")
        .groupBy("description")
        .agg(F.sum("_n").cast("long").alias("trip_count"))
        .orderBy(F.desc("trip_count"), F.asc("description"))
    )


def monthly_rate_mix(clean: DataFrame, dim_rate: DataFrame) -> DataFrame:
    """Clean trip count per source month and rate description; codes compare by value."""
    per_code = clean.groupBy("source_month", "RatecodeID").agg(F.count("*").alias("_n"))
    codes = dim_rate.select(F.col("rate_code_id").cast("double").alias("RatecodeID"), "description")
    return (
        per_code.join(F.broadcast(codes), "RatecodeID", "inner")
        .groupBy("source_month", "description")
        .agg(F.sum("_n").cast("long").alias("trip_count"))
    )


# --------------------------------------------------------------- heat map ---
def pickup_heatmap(fact: DataFrame, dim_hours: DataFrame | None = None) -> DataFrame:
    """Fact count by pickup weekday (Sunday 0) and hour; non-empty cells only, ordered.

    Without a stored hour dimension, weekday and hour are read from the hour keys themselves.
    """
    per_hour = (
        fact.filter(F.col("pickup_datetime_id").isNotNull())
        .groupBy("pickup_datetime_id")
        .agg(F.count("*").alias("_n"))
    )
    if dim_hours is None:
        part = lambda start, size: F.substring("pickup_datetime_id", start, size).cast("int")
        placed = per_hour.select("_n", weekday_sunday0(F.make_date(part(1, 4), part(5, 2), part(7, 2))).cast("int").alias("day_of_week"), part(9, 2).alias("hour_of_day"))
    else:
        hours = dim_hours.select(
            F.col("datetime_id").alias("pickup_datetime_id"),
            (F.col("weekday") - 1).cast("int").alias("day_of_week"),
            F.col("hour").cast("int").alias("hour_of_day"),
        )
        placed = per_hour.join(hours, "pickup_datetime_id", "inner")
    return (
        placed.groupBy("day_of_week", "hour_of_day")
        .agg(F.sum("_n").cast("long").alias("trip_count"))
        .withColumn("day_name", day_name("day_of_week"))
        .orderBy("day_of_week", "hour_of_day")
    )


def pickup_heatmap_matrix(heatmap: DataFrame) -> DataFrame:
    """Seven rows Monday to Sunday, columns '0'..'23'; an empty cell is null, not 0."""
    spark = heatmap.sparkSession
    pivoted = heatmap.groupBy("day_name").pivot("hour_of_day", list(range(24))).agg(F.sum("trip_count"))
    days = constant_frame(spark, list(enumerate(DAY_NAMES_MONDAY_FIRST)), "_pos int, day_name string")
    hour_cols = [F.col(str(h)).cast("long").alias(str(h)) for h in range(24)]
    return (
        days.join(pivoted, "day_name", "left")
        .orderBy("_pos")
        .select("day_name", *hour_cols)
    )


def pickup_heatmap_by_month(clean: DataFrame) -> DataFrame:
    """Clean trips by source month, pickup weekday (Sunday 0) and wall-clock hour."""
    return (
        clean.filter(F.col(PICKUP).isNotNull())
        .groupBy(
            "source_month",
            weekday_sunday0(PICKUP).cast("int").alias("day_of_week"),
            F.hour(PICKUP).cast("int").alias("hour_of_day"),
        )
        .agg(F.count("*").alias("trip_count"))
        .select("source_month", "day_of_week", "hour_of_day", day_name("day_of_week").alias("day_name"), "trip_count")
    )


def hourly_zone_demand(clean: DataFrame) -> DataFrame:
    """Clean trip count per pickup zone id and wall-clock pickup hour."""
    return (
        clean.filter(F.col(PICKUP).isNotNull())
        .groupBy(
            F.col("PULocationID").try_cast("int").alias("pickup_location_id"),
            hour_floor(PICKUP).alias("hour_start"),
        )
        .agg(F.count("*").alias("trip_count"))
    )


# ------------------------------------------------------------------ zones ---
def _zone_names(dim_loc: DataFrame, prefix: str = "") -> DataFrame:
    return dim_loc.select(
        F.col("location_id").alias(f"{prefix}location_id"),
        F.col("zone").alias(f"{prefix}zone"),
        F.col("borough").alias(f"{prefix}borough"),
    )


def trips_by_zone(fact: DataFrame, dim_loc: DataFrame, role: str = "pickup") -> DataFrame:
    """Fact count per (zone, borough) text of the pickup or dropoff zone.

    IDs sharing both names merge; null text is a group of its own.
    """
    key = f"{role}_location_id"
    per_id = fact.filter(F.col(key).isNotNull()).groupBy(key).agg(F.count("*").alias("_n"))
    names = _zone_names(dim_loc).withColumnRenamed("location_id", key)
    return (
        per_id.join(names, key, "inner")
        .groupBy("zone", "borough")
        .agg(F.sum("_n").cast("long").alias("trip_count"))
        .withColumn("location_full", location_label("zone", "borough"))
    )


def _route_counts(per_pair: DataFrame, dim_loc: DataFrame, pu: str, do: str) -> DataFrame:
    """Join zone names of both ends to per-id-pair counts (ids compared as numbers)."""
    pick = dim_loc.select(
        F.col("location_id").cast(per_pair.schema[pu].dataType).alias(pu), F.col("zone").alias("pickup_zone")
    )
    drop = dim_loc.select(
        F.col("location_id").cast(per_pair.schema[do].dataType).alias(do), F.col("zone").alias("dropoff_zone")
    )
    return per_pair.join(pick, pu, "inner").join(drop, do, "inner")


def trips_by_route(fact: DataFrame, dim_loc: DataFrame) -> DataFrame:
    """Fact count per directed (pickup_zone, dropoff_zone) pair of zone names."""
    pu, do = "pickup_location_id", "dropoff_location_id"
    per_pair = (
        fact.filter(F.col(pu).isNotNull() & F.col(do).isNotNull())
        .groupBy(pu, do)
        .agg(F.count("*").alias("_n"))
    )
    return (
        _route_counts(per_pair, dim_loc, pu, do)
        .groupBy("pickup_zone", "dropoff_zone")
        .agg(F.sum("_n").cast("long").alias("trip_count"))
        .withColumn("route", route_label("pickup_zone", "dropoff_zone"))
    )


def route_fare_summary(fact: DataFrame, dim_loc: DataFrame) -> DataFrame:
    """Per directed route of zone names: trip count and mean total, distance and tip.

    Means are merged from per-pair sums and non-null counts, so the pre-join
    aggregate stays exact.
    """
    pu, do = "pickup_location_id", "dropoff_location_id"
    measures = ["total_amount", "trip_distance", "tip_amount"]
    per_pair = (
        fact.filter(F.col(pu).isNotNull() & F.col(do).isNotNull())
        .groupBy(pu, do)
        .agg(
            F.count("*").alias("_n"),
            *[F.sum(m).alias(f"_s_{m}") for m in measures],
            *[F.count(m).alias(f"_c_{m}") for m in measures],
        )
    )
    grouped = (
        _route_counts(per_pair, dim_loc, pu, do)
        .groupBy("pickup_zone", "dropoff_zone")
        .agg(
            F.sum("_n").cast("long").alias("trip_count"),
            *[F.sum(f"_s_{m}").alias(f"_s_{m}") for m in measures],
            *[F.sum(f"_c_{m}").alias(f"_c_{m}") for m in measures],
        )
    )
    return grouped.select(
        "pickup_zone",
        "dropoff_zone",
        "trip_count",
        *[F.try_divide(F.col(f"_s_{m}"), F.col(f"_c_{m}")).alias(f"avg_{m}") for m in measures],
    )


def top_k(df: DataFrame, k: int, names: list[str]) -> DataFrame:
    """The ``k`` rows with the largest ``trip_count``; ties by ``names`` ascending, nulls first.

    Spark compares strings by UTF-8 bytes, which is code point order, so the
    result does not depend on partitioning.  Planned as a single top-k
    (``TakeOrderedAndProject``): each task keeps only its best ``k`` rows.
    """
    order = [F.desc("trip_count")] + [F.asc_nulls_first(n) for n in names]
    return df.orderBy(*order).limit(k)


def top_zones(fact: DataFrame, dim_loc: DataFrame, role: str = "pickup", k: int = 10) -> DataFrame:
    """The ``k`` busiest zones of the role, labelled 'zone (borough)'."""
    return top_k(trips_by_zone(fact, dim_loc, role), k, ["zone", "borough"])


def top_routes(fact: DataFrame, dim_loc: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most travelled routes between zone names, labelled 'pickup to dropoff'."""
    return top_k(trips_by_route(fact, dim_loc), k, ["pickup_zone", "dropoff_zone"])


def top_routes_by_month(clean: DataFrame, zones_dim: DataFrame, k: int = 10) -> DataFrame:
    """Per source month, the ``k`` most travelled routes between zone names.

    Trips collapse to (month, zone-id pair) counts before the join; the
    ranking window then sees at most one row per zone-name pair and month.
    """
    pu, do = "PULocationID", "DOLocationID"
    per_pair = (
        clean.filter(F.col(pu).isNotNull() & F.col(do).isNotNull())
        .groupBy("source_month", pu, do)
        .agg(F.count("*").alias("_n"))
    )
    counts = (
        _route_counts(per_pair, zones_dim, pu, do)
        .groupBy("source_month", "pickup_zone", "dropoff_zone")
        .agg(F.sum("_n").cast("long").alias("trip_count"))
    )
    rank = Window.partitionBy("source_month").orderBy(
        F.desc("trip_count"), F.asc_nulls_first("pickup_zone"), F.asc_nulls_first("dropoff_zone")
    )
    return (
        counts.withColumn("_rank", F.row_number().over(rank))
        .filter(F.col("_rank") <= k)
        .select(
            "source_month",
            "pickup_zone",
            "dropoff_zone",
            "trip_count",
            route_label("pickup_zone", "dropoff_zone").alias("route"),
        )
    )


# ----------------------------------------------------------------- shapes ---
def table_shape(df: DataFrame, dataset: str, n_cols: int | None = None) -> DataFrame:
    """One row: ``dataset, n_rows, n_cols`` of ``df`` (rows counted, repeats included)."""
    cols = len(df.columns) if n_cols is None else n_cols
    return df.agg(F.count("*").alias("n_rows")).select(
        F.lit(dataset).alias("dataset"), F.col("n_rows"), F.lit(cols).cast("int").alias("n_cols")
    )


def preview(df: DataFrame, n: int = 5) -> DataFrame:
    """At most ``n`` rows of an unordered result; each task stops after ``n`` rows."""
    return df.limit(n)




def trip_duration_quantiles(clean: DataFrame, quantiles: tuple[float, ...] = (0.5, 0.9)) -> DataFrame:
    """Per source month and rate code: trip count and exact duration quantiles in minutes.

    Each quantile is the value at position ``ceil(q * n)`` of the group's
    sorted durations.  All quantiles come from the same two passes of the
    bounded order statistic, so a month or rate code holding most trips
    never lands in one task.
    """
    from meterline.operators.quantiles import exact_quantiles_by

    minutes = wall_clock_minutes_between("tpep_pickup_datetime", "tpep_dropoff_datetime")
    durations = clean.filter(F.col("RatecodeID").isNotNull()).select("source_month", "RatecodeID", minutes.alias("minutes"))
    keys = ["source_month", "RatecodeID"]
    long = exact_quantiles_by(durations, "minutes", list(quantiles), keys)
    labels = [F.max(F.when(F.col("quantile") == F.lit(float(q)), F.col("cutoff"))).alias(f"p{int(round(q * 100))}_minutes") for q in quantiles]
    return long.groupBy(*keys).agg(F.max("n_rows").alias("trip_count"), *labels)


AIRPORT_SERVICE_ZONES = ("Airports", "Airfield")


def airport_trips(clean: DataFrame, zones_dim: DataFrame, service_zones=AIRPORT_SERVICE_ZONES) -> DataFrame:
    """Per source month, airport zone and role (pickup or dropoff): clean trip count and mean total.

    One scan emits both roles of every trip; counts and sums collapse per
    (month, role, zone id) map-side before the zone lookup is joined and
    filtered to the airport service zones.
    """
    roles = F.array(
        F.struct(F.lit("pickup").alias("role"), F.col("PULocationID").alias("location_id")),
        F.struct(F.lit("dropoff").alias("role"), F.col("DOLocationID").alias("location_id")),
    )
    per_id = (
        clean.select("source_month", "total_amount", F.explode(roles).alias("_r"))
        .select("source_month", "total_amount", "_r.role", "_r.location_id")
        .filter(F.col("location_id").isNotNull())
        .groupBy("source_month", "role", "location_id")
        .agg(F.count("*").alias("_n"), F.sum("total_amount").alias("_s"), F.count("total_amount").alias("_c"))
    )
    airports = zones_dim.filter(F.col("service_zone").isin(*service_zones)).select(
        F.col("location_id").cast("long").alias("location_id"), "zone"
    )
    return (
        per_id.join(airports, "location_id", "inner")
        .groupBy("source_month", "zone", "role")
        .agg(F.sum("_n").cast("long").alias("trip_count"), F.sum("_s").alias("_s"), F.sum("_c").alias("_c"))
        .select("source_month", "zone", "role", "trip_count", F.try_divide(F.col("_s"), F.col("_c")).alias("avg_total_amount"))
    )


__all__ = [
    "hourly_zone_demand",
    "monthly_rate_mix",
    "payment_detail",
    "pickup_heatmap",
    "pickup_heatmap_by_month",
    "pickup_heatmap_matrix",
    "preview",
    "route_fare_summary",
    "table_shape",
    "tip_by_payment_type",
    "top_k",
    "top_routes",
    "top_routes_by_month",
    "top_zones",
    "trips_by_rate_code",
    "trips_by_route",
    "trips_by_zone",
    "trip_duration_quantiles",
    "airport_trips",
]
