"""Trip reports that are kept up to date month by month."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.operators import cleaning
from meterline.operators import reports as ops
from meterline.operators.star import dim_location, dim_rate_code, fact_trips
from meterline.sources.parquet import write_replacing_partitions

COUNTS = "report string, label_1 string, label_2 string, trip_count bigint, source_month string"


class ReportStore:
    """Each month's share of every report's counts, stored by month.

    A month that is delivered again replaces its own share; the reports are sums over a few shares, so
    the trips of other months are never read again.
    """

    def __init__(self, spark: SparkSession, path: str, zones: DataFrame):
        self.spark, self.path = spark, path
        self.locations, self.rates = dim_location(zones), dim_rate_code(spark)

    def deliver(self, raw: DataFrame) -> None:
        """Clean the months that ``raw`` holds, each with its own cutoff, and store their counts in place of earlier ones."""
        months = [r[0] for r in raw.select("source_month").distinct().collect()]
        clean, _ = cleaning.clean_trips(raw, exact=True)
        for month in months:
            own = clean.filter(F.col("source_month") == F.lit(month))
            fact = fact_trips(own)
            shares = [
                ("trips_by_rate_code", ops.trips_by_rate_code(fact, self.rates), "description", None),
                ("pickup_heatmap", ops.pickup_heatmap_by_month(own), "day_name", "hour_of_day"),
                ("trips_by_pickup_zone", ops.trips_by_zone(fact, self.locations, "pickup"), "zone", "borough"),
                ("trips_by_dropoff_zone", ops.trips_by_zone(fact, self.locations, "dropoff"), "zone", "borough"),
                ("trips_by_route", ops.trips_by_route(fact, self.locations), "pickup_zone", "dropoff_zone"),
            ]
            # An empty report marks the month, so that one without trips also replaces its share.
            rows = self.spark.range(1).select(F.lit(None).cast("string").alias("report"), *[F.lit(None).cast("string").alias(c) for c in ("label_1", "label_2")], F.lit(0).cast("long").alias("trip_count"))
            for name, counts, first, second in shares:
                label = lambda c: (F.col(c) if c else F.lit(None)).cast("string")
                rows = rows.union(counts.select(F.lit(name), label(first), label(second), "trip_count"))
            write_replacing_partitions(rows.withColumn("source_month", F.lit(month)), self.path, ["source_month"])

    def reports(self) -> DataFrame:
        """All reports as they stand: ``report, label_1, label_2, trip_count``."""
        shares = self.spark.read.schema(COUNTS).parquet(self.path).filter(F.col("report").isNotNull())
        return shares.groupBy("report", "label_1", "label_2").agg(F.sum("trip_count").alias("trip_count"))


def refresh_reports(store: ReportStore, correction: DataFrame) -> DataFrame:
    """Take in a corrected month; every report's counts now, beside ``previous_count`` before it."""
    label = ["report", "label_1", "label_2"]
    before = store.reports().collect()  # one row per group of a report, a number that zones and hours bound
    store.deliver(correction)
    then = store.spark.createDataFrame(before, "report string, label_1 string, label_2 string, previous_count bigint")
    now = store.reports().alias("now")
    same = (F.col("now.report") == then["report"]) & F.col("now.label_1").eqNullSafe(then["label_1"]) & F.col("now.label_2").eqNullSafe(then["label_2"])
    return now.join(then, same, "left").select(*[F.col(f"now.{c}") for c in label], F.coalesce("previous_count", F.lit(0).cast("long")).alias("previous_count"), "trip_count")


__all__ = ["ReportStore", "refresh_reports"]
