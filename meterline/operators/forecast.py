"""Forecasts from what trips did before: pickups per zone and hour, and quotes for single trips."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterline.functions.time import hour_floor, wall_clock_minutes_between
from meterline.operators.quantiles import exact_quantile_by
from meterline.schemas import DROPOFF, PICKUP
from meterline.workspace import stored_once

#: Weeks of history behind a forecast.
WEEKS = 4
#: How many weeks of its own a zone needs at an hour of the week for that to weigh as much as the city's pattern.
OWN_WEEKS = 12
#: How many trips of its own a route needs to weigh as much as its two zones.
OWN_TRIPS = 3


def last_week_of(month: str) -> tuple[dt.datetime, dt.datetime]:
    """Start and end of the last seven days of a ``YYYY-MM`` month."""
    year, number = map(int, month.split("-"))
    end = dt.datetime(year + number // 12, number % 12 + 1, 1)
    return end - dt.timedelta(days=7), end


def forecast_zone_demand(clean: DataFrame, zones: DataFrame) -> DataFrame:
    """Pickups of every zone and hour in the last week of the latest month, forecast and actual.

    Columns: ``location_id, hour_start, actual, baseline, predicted``.  The forecast rests on the four weeks before.
    A zone's mean is spread over the hours of the week as in the whole city, and drawn towards the zone's own
    count at that hour of the week as far as there is evidence for it.  ``baseline`` is the zone's plain mean.
    """
    month = clean.agg(F.max("source_month")).first()[0]
    start, end = last_week_of(month) if month else (dt.datetime(1970, 1, 8),) * 2
    history = start - dt.timedelta(weeks=WEEKS)
    moment = lambda t: F.lit(t.isoformat(sep=" ")).cast("timestamp_ntz")
    known = zones.select(F.col("LocationID").cast("int").alias("location_id")).distinct()
    pickups = clean.filter((F.col(PICKUP) >= moment(history)) & (F.col(PICKUP) < moment(end)))
    counts = pickups.groupBy(F.col("PULocationID").cast("int").alias("location_id"), hour_floor(PICKUP).alias("hour_start")).agg(F.count("*").alias("n")).join(F.broadcast(known), "location_id")

    def slot(t: str) -> Column:
        return (F.weekday(t) * 24 + F.hour(t)).alias("slot")

    before = counts.filter(F.col("hour_start") < moment(start))
    by_zone = before.groupBy("location_id", slot("hour_start")).agg(F.sum("n").alias("own"))
    by_slot = by_zone.groupBy("slot").agg(F.sum("own").alias("city"))
    level = by_zone.groupBy("location_id").agg((F.sum("own") / (WEEKS * 168)).alias("baseline"))
    city_mean = F.sum("own") / 168
    hours = known.filter(F.lit(month is not None)).select("location_id", F.explode(F.sequence(F.lit(0), F.lit(167))).alias("hour"))
    grid = hours.select("location_id", (moment(start) + F.make_dt_interval(F.lit(0), F.col("hour"))).cast("timestamp_ntz").alias("hour_start"))
    actual = counts.filter(F.col("hour_start") >= moment(start)).withColumnRenamed("n", "actual")
    mean = by_zone.agg(city_mean.alias("city_mean"))
    joined = (
        grid.withColumn("slot", F.weekday("hour_start") * 24 + F.hour("hour_start"))
        .join(actual, ["location_id", "hour_start"], "left")
        .join(level, "location_id", "left")
        .join(by_zone, ["location_id", "slot"], "left")
        .join(by_slot, "slot", "left")
        .join(F.broadcast(mean))
    )
    zero = lambda c: F.coalesce(c, F.lit(0))
    usual = zero("baseline") * zero(F.try_divide(zero("city"), "city_mean"))
    predicted = (zero("own") + OWN_WEEKS * usual) / (WEEKS + OWN_WEEKS)
    return joined.select("location_id", "hour_start", zero("actual").cast("long").alias("actual"), zero("baseline").cast("double").alias("baseline"), predicted.cast("double").alias("predicted"))


def quote_trips(clean: DataFrame) -> DataFrame:
    """Minutes and total of each trip of the latest month, quoted from the months before, beside what they were.

    A quote is the median of the route's earlier trips, drawn towards what its pickup and dropoff zones
    suggest when the route had few.  Without earlier months there are no rows.
    The few columns needed are read some ten times, so they are stored once instead of cleaning the trips each time.
    """
    minutes = wall_clock_minutes_between(PICKUP, DROPOFF)
    trips = stored_once(clean.select("source_month", PICKUP, "passenger_count", "PULocationID", "DOLocationID", minutes.alias("actual_minutes"), F.col("total_amount").alias("actual_total")), "quoted-trips")
    months = [r[0] for r in trips.select("source_month").distinct().orderBy("source_month").collect()]
    latest = months[-1] if len(months) > 1 else None
    history = trips.filter(F.col("source_month") < F.lit(latest))
    quoted = trips.filter(F.col("source_month") == F.lit(latest))
    for measure in ("minutes", "total"):
        value = f"actual_{measure}"
        middle = exact_quantile_by(history, value, 0.5).select(F.col("cutoff").alias(f"baseline_{measure}"))
        quoted = quoted.join(F.broadcast(middle))
    typical = [F.percentile_approx(f"actual_{m}", 0.5, 1000) for m in ("minutes", "total")]
    for side, keys in (("pickup", ["PULocationID"]), ("dropoff", ["DOLocationID"]), ("route", ["PULocationID", "DOLocationID"])):
        found = history.groupBy(*keys).agg(F.count("*").alias(f"_{side}_n"), typical[0].alias(f"_{side}_minutes"), typical[1].alias(f"_{side}_total"))
        quoted = quoted.join(found, keys, "left")

    def quote(measure: str) -> Column:
        base = F.col(f"baseline_{measure}")
        zones = F.greatest(F.coalesce(f"_pickup_{measure}", base) + F.coalesce(f"_dropoff_{measure}", base) - base, F.lit(0.0))
        n = F.coalesce("_route_n", F.lit(0))
        return (n * F.coalesce(f"_route_{measure}", F.lit(0.0)) + OWN_TRIPS * zones) / (n + OWN_TRIPS)

    shown = [PICKUP, "passenger_count", "PULocationID", "DOLocationID"]
    return quoted.select(*shown, *[c for m in ("minutes", "total") for c in (F.col(f"actual_{m}"), quote(m).alias(f"quoted_{m}"), F.col(f"baseline_{m}"))])


__all__ = ["forecast_zone_demand", "last_week_of", "quote_trips"]
