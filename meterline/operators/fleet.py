"""How many cabs a day needs, and how many rides could share one.

Both reports first count trips per moment, so that the ordered steps after it work
on a table whose size the calendar bounds, however many trips there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterline.functions.time import hour_floor, wall_clock_micros
from meterline.schemas import DROPOFF, PICKUP

MINUTE = 60_000_000


def daily_peak_fleet(trips: DataFrame) -> DataFrame:
    """Per day with a trip under way: ``day, peak_trips, peak_start``.

    A trip is under way from its pickup, included, to its dropoff, excluded.  The
    sweep over all starts and ends is cut into hours: sums per hour tell how
    many trips run over into each, and every hour is then swept on its own.
    ``peak_start`` is the day's earliest moment with the most trips, which is
    midnight if those of the day before already reach it.
    """
    events = trips.select(F.explode(F.array(F.struct(F.col(PICKUP).alias("at"), F.lit(1).alias("change")), F.struct(F.col(DROPOFF).alias("at"), F.lit(-1).alias("change")))).alias("e")).select("e.at", "e.change")
    moments = events.groupBy("at").agg(F.sum("change").alias("change"))
    # Every midnight counts as a moment, also on days without a start or end.
    span = moments.agg(F.min(F.to_date("at")).alias("first"), F.max(F.to_date("at")).alias("last")).filter("first IS NOT NULL")
    days = span.select(F.explode(F.sequence("first", "last")).alias("day"))
    midnights = days.select(F.col("day").cast("timestamp_ntz").alias("at"), F.lit(0).cast("long").alias("change"))
    placed = moments.union(midnights).groupBy("at").agg(F.sum("change").alias("change")).withColumn("hour", hour_floor("at"))
    by_hour = placed.groupBy("hour").agg(F.sum("change").alias("_sum"))
    # One row per hour of the calendar.
    earlier = Window.orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    carried = by_hour.select("hour", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_before"))
    within = Window.partitionBy("hour").orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    level = placed.join(carried, "hour").withColumn("trips", F.col("_before") + F.sum("change").over(within))
    peak = F.max(F.struct("trips", (-wall_clock_micros("at")).alias("early"), "at")).alias("peak")
    busiest = level.groupBy(F.to_date("at").alias("day")).agg(peak).filter("peak.trips > 0")
    return busiest.select("day", F.col("peak.trips").alias("peak_trips"), F.col("peak.at").alias("peak_start"))


def shareable_trips(trips: DataFrame, minutes: int = 10, most_passengers: int = 2) -> DataFrame:
    """Per directed route: ``trip_count`` and ``shared_pairs``, the most pairs of trips that could share a cab at once.

    Two trips can share one if their pickups are at most ``minutes`` apart.  Where each
    pickup follows the one before it so closely, neighbours pair up, and one trip of an odd number
    stays alone.  A trip delivered with several months counts once.
    """
    small = trips.filter((F.col("passenger_count") <= most_passengers) & F.col("PULocationID").isNotNull() & F.col("DOLocationID").isNotNull())
    once = small.drop("source_month").distinct()
    route = ["PULocationID", "DOLocationID"]
    moments = once.groupBy(*route, PICKUP).agg(F.count("*").alias("n")).withColumn("_at", wall_clock_micros(PICKUP))
    in_order = Window.partitionBy(*route).orderBy("_at")
    apart = F.coalesce(F.col("_at") - F.lag("_at").over(in_order) > minutes * MINUTE, F.lit(True))
    runs = moments.withColumn("_new", apart.cast("int")).withColumn("_run", F.sum("_new").over(in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    lengths = runs.groupBy(*route, "_run").agg(F.sum("n").alias("n"))
    return lengths.groupBy(*route).agg(F.sum("n").alias("trip_count"), F.sum(F.floor(F.col("n") / 2)).cast("long").alias("shared_pairs"))


__all__ = ["daily_peak_fleet", "shareable_trips"]
