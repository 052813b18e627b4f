"""What trips earned, and which trip each refund pays back."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterline.functions.time import wall_clock_micros
from meterline.schemas import PICKUP

MONEY = "decimal(38,2)"
#: What a refund has in common with the trip it pays back, apart from the amount.
SAME = ["VendorID", "PULocationID", "DOLocationID", "trip_distance"]


def monthly_revenue(raw: DataFrame, zones: DataFrame) -> DataFrame:
    """Charges less refunds per month, vendor and pickup borough, with subtotals.

    ``level`` says what a row sums up: one ``borough``, all of a ``vendor`` or a ``month``, or
    ``all``; the columns summed over are null.  Amounts are rounded to cents once, halves away
    from zero, and added exactly.
    """
    total = F.col("total_amount")
    finite = total.isNotNull() & ~F.isnan(total) & (F.abs(total) < float("inf"))
    cents = F.when(finite, total).cast("decimal(28,2)")
    rows = raw.select("source_month", "VendorID", "PULocationID", cents.alias("cents")).filter("cents <> 0")
    charge = F.col("cents") > 0
    # Zones join the sums, not the trips.
    by_zone = rows.groupBy("source_month", "VendorID", "PULocationID").agg(
        F.count_if(charge).alias("charges"),
        F.count_if(~charge).alias("refunds"),
        F.sum(F.when(charge, F.col("cents")).otherwise(0)).alias("charged"),
        F.sum(F.when(~charge, -F.col("cents")).otherwise(0)).alias("refunded"),
    )
    names = zones.select(F.col("LocationID").cast("long").alias("_zone"), F.col("Borough").alias("borough"))
    named = by_zone.join(F.broadcast(names), F.col("PULocationID") == F.col("_zone"), "left")
    summed = named.rollup("source_month", "VendorID", "borough").agg(
        F.grouping_id().alias("_over"), *[F.sum(c).alias(c) for c in ("charges", "refunds")], *[F.sum(c).cast(MONEY).alias(c) for c in ("charged", "refunded")]
    )
    level = F.when(F.col("_over") == 0, "borough").when(F.col("_over") == 1, "vendor").when(F.col("_over") == 3, "month").otherwise("all")
    return summed.select(level.alias("level"), "source_month", "VendorID", "borough", "charges", "refunds", "charged", "refunded", (F.col("charged") - F.col("refunded")).cast(MONEY).alias("net"))


def match_refunds(raw: DataFrame, minutes: int = 60) -> DataFrame:
    """Each refund with the pickup time of the one earlier charge that it pays back, or null.

    Refunds choose in order of time, each the latest charge of the same trip and amount that is still
    free and at most ``minutes`` old.  That is how brackets match: a charge opens and a refund
    closes, so both stand at the same depth.  A running count gives the depths, and each refund's
    charge is the row before it at its depth.  If that one is too old, so are all that are left.
    """
    total = F.col("total_amount")
    shown = [*SAME, "total_amount", PICKUP]
    rows = raw.select(*shown).filter((total != 0) & ~F.isnan(total))
    known = ~F.isnan("trip_distance")
    for column in (*SAME, PICKUP):
        known = known & F.col(column).isNotNull()
    known = F.coalesce(known, F.lit(False))
    refunds = rows.filter(total < 0)
    able = rows.filter(known).withColumn("_amount", F.abs(total)).withColumn("_change", F.when(total < 0, -1).otherwise(1))
    key = [*SAME, "_amount"]
    # Most trips are never refunded; only those that share a refund's values are put in order.
    concerned = able.join(able.filter("_change < 0").select(*key).distinct(), key, "left_semi").withColumn("_at", wall_clock_micros(PICKUP))
    in_order = Window.partitionBy(*key).orderBy("_at", F.desc("_change"))
    counted = concerned.withColumn("_place", F.row_number().over(in_order))
    by_place = Window.partitionBy(*key).orderBy("_place")
    before = by_place.rowsBetween(Window.unboundedPreceding, -1)
    summed = counted.withColumn("_sum", F.sum("_change").over(by_place.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    # The least sum so far is where nothing is open.
    floor = F.least(F.coalesce(F.min("_sum").over(before), F.lit(0)), F.lit(0))
    deep = summed.withColumn("_depth", F.col("_sum") - floor + F.when(F.col("_change") < 0, 1).otherwise(0))
    at_depth = Window.partitionBy(*key, "_depth").orderBy("_place")
    recent = (F.col("_depth") > 0) & (F.lag("_change").over(at_depth) > 0) & (F.col("_at") - F.lag("_at").over(at_depth) <= minutes * 60_000_000)
    matched = deep.withColumn("charge_pickup", F.when(recent, F.lag(PICKUP).over(at_depth))).filter("_change < 0")
    unable = refunds.filter(~known).withColumn("charge_pickup", F.lit(None).cast("timestamp_ntz"))
    return matched.select(*shown, "charge_pickup").unionByName(unable)


__all__ = ["match_refunds", "monthly_revenue"]
