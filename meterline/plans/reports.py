"""Report jobs: the six dashboard reports and the trip-level report variants.

Facts are the clean trips (exact cutoff) turned into fact rows; the zone
dimension is the lookup; the hour dimension holds the hours of the same
clean trips.  Dimension joins happen after the facts are pre-aggregated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterline.operators import profiling
from meterline.operators import reports as ops
from meterline.operators.star import dim_datetime, dim_location, dim_payment_type, dim_rate_code, fact_trips
from meterline.plans.cleaning import exact_clean_trips
from meterline.plans.inputs import raw_trips, zone_lookup


class StarInputs:
    """Facts and dimensions derived once per job from a folder of tables."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.clean = exact_clean_trips(spark, tables_dir)
        self.fact = fact_trips(self.clean)
        self.zones = zone_lookup(spark, tables_dir)
        self.dim_location = dim_location(self.zones)
        self.dim_rate = dim_rate_code(spark)
        self.dim_payment = dim_payment_type(spark)

    @property
    def dim_hours(self) -> DataFrame:
        return dim_datetime(self.clean)


def payment_detail(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every fact's distance, total, tip and payment code with the payment description."""
    s = StarInputs(spark, tables_dir)
    return ops.payment_detail(s.fact, s.dim_payment)


def report_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five rows of the payment detail report."""
    return ops.preview(payment_detail(spark, tables_dir), 5)


def tip_by_payment_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per payment description: trips, mean tip and total, and the share of trips with a tip."""
    return ops.tip_by_payment_type(payment_detail(spark, tables_dir))


def trips_by_rate_code(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact count per rate code description, most frequent first."""
    s = StarInputs(spark, tables_dir)
    return ops.trips_by_rate_code(s.fact, s.dim_rate)


def pickup_heatmap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact count per pickup weekday (Sunday 0) and hour, non-empty cells only."""
    s = StarInputs(spark, tables_dir)
    return ops.pickup_heatmap(s.fact)


def pickup_heatmap_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The heat map pivoted to seven weekday rows (Monday first) and 24 hour columns."""
    return ops.pickup_heatmap_matrix(pickup_heatmap(spark, tables_dir))


def trips_by_pickup_zone(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact count per pickup (zone, borough) text."""
    s = StarInputs(spark, tables_dir)
    return ops.trips_by_zone(s.fact, s.dim_location, "pickup")


def trips_by_dropoff_zone(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact count per dropoff (zone, borough) text."""
    s = StarInputs(spark, tables_dir)
    return ops.trips_by_zone(s.fact, s.dim_location, "dropoff")


def trips_by_route(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact count per directed pair of pickup and dropoff zone names."""
    s = StarInputs(spark, tables_dir)
    return ops.trips_by_route(s.fact, s.dim_location)


def top_pickup_zones(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten busiest pickup zones, labelled 'zone (borough)'."""
    s = StarInputs(spark, tables_dir)
    return ops.top_zones(s.fact, s.dim_location, "pickup", 10)


def top_dropoff_zones(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten busiest dropoff zones, labelled 'zone (borough)'."""
    s = StarInputs(spark, tables_dir)
    return ops.top_zones(s.fact, s.dim_location, "dropoff", 10)


def top_routes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most travelled routes between zone names."""
    s = StarInputs(spark, tables_dir)
    return ops.top_routes(s.fact, s.dim_location, 10)


def route_fare_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per directed route of zone names: trips and mean total, distance and tip."""
    s = StarInputs(spark, tables_dir)
    return ops.route_fare_summary(s.fact, s.dim_location)


def hourly_zone_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean trips per pickup zone id and wall-clock pickup hour: a demand time series."""
    return ops.hourly_zone_demand(exact_clean_trips(spark, tables_dir))


def monthly_rate_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean trips per source month and rate code description."""
    return ops.monthly_rate_mix(exact_clean_trips(spark, tables_dir), dim_rate_code(spark))


def pickup_heatmap_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean trips per source month, pickup weekday (Sunday 0) and hour."""
    return ops.pickup_heatmap_by_month(exact_clean_trips(spark, tables_dir))


def top_routes_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most travelled routes between zone names within each source month."""
    clean = exact_clean_trips(spark, tables_dir)
    return ops.top_routes_by_month(clean, dim_location(zone_lookup(spark, tables_dir)), 10)


def duplicate_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows delivered more than once, with their number of copies."""
    return profiling.duplicate_trips(raw_trips(spark, tables_dir))


def late_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows whose wall-clock pickup month differs from their file's month."""
    return profiling.late_trips(raw_trips(spark, tables_dir))


def column_null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per source month and raw column: rows holding null there, and all rows."""
    return profiling.column_null_profile(raw_trips(spark, tables_dir))


def dashboard_from_warehouse(wh) -> dict[str, DataFrame]:
    """The six dashboard reports (the heat map in both shapes) from a loaded warehouse's tables."""
    fact = wh.table("fact_trips")
    loc = wh.table("dim_location")
    heat = ops.pickup_heatmap(fact, wh.table("dim_datetime"))
    return {
        "payment_detail": ops.payment_detail(fact, wh.table("dim_payment_type")),
        "trips_by_rate_code": ops.trips_by_rate_code(fact, wh.table("dim_rate_code")),
        "pickup_heatmap": heat,
        "pickup_heatmap_matrix": ops.pickup_heatmap_matrix(heat),
        "top_pickup_zones": ops.top_zones(fact, loc, "pickup", 10),
        "top_dropoff_zones": ops.top_zones(fact, loc, "dropoff", 10),
        "top_routes": ops.top_routes(fact, loc, 10),
    }


def refresh_dashboard(wh, out_dir: str) -> DataFrame:
    """Write every dashboard report under ``out_dir``; returns ``report, row_count, path``.

    Each report is one pre-aggregating pass over the stored facts; the
    written copies are what a dashboard reads, so viewing never rescans trips.
    """
    from meterline.sources.constant import constant_frame
    from meterline.workspace import join_path

    spark = wh.spark
    rows = []
    for name, df in dashboard_from_warehouse(wh).items():
        path = join_path(out_dir, name)
        df.write.mode("overwrite").parquet(path)
        rows.append((name, spark.read.parquet(path).count(), path))
    return constant_frame(spark, rows, "report string, row_count bigint, path string")


def dashboard_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the warehouse from the tables, then refresh the dashboard reports from it in one run."""
    from meterline.plans.warehouse import Warehouse
    from meterline.workspace import join_path, new_work_dir

    work = new_work_dir(spark, "dashboard")
    wh = Warehouse(spark, join_path(work, "star"))
    wh.load_months(exact_clean_trips(spark, tables_dir), zone_lookup(spark, tables_dir))
    return refresh_dashboard(wh, join_path(work, "reports"))


def table_shape(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row and column counts of the payment detail report and the fare feature set."""
    from meterline.operators.model import FEATURE_COLUMNS, fare_features

    s = StarInputs(spark, tables_dir)
    detail = ops.payment_detail(s.fact, s.dim_payment)
    features = fare_features(s.clean)
    return ops.table_shape(detail, "payment_detail", 5).unionByName(
        ops.table_shape(features, "fare_features", len(FEATURE_COLUMNS))
    )


def fare_component_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows per month and payment type whose total differs from the sum of its charges."""
    return profiling.fare_component_mismatch(raw_trips(spark, tables_dir))


def trip_duration_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median and 90th-percentile trip minutes of clean trips per month and rate code."""
    return ops.trip_duration_quantiles(exact_clean_trips(spark, tables_dir))


def airport_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean trips starting or ending at airport zones, per month, zone and role."""
    clean = exact_clean_trips(spark, tables_dir)
    return ops.airport_trips(clean, dim_location(zone_lookup(spark, tables_dir)))


def refund_mirror_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refund and dispute rows per month, and how many mirror an original trip of the same file."""
    return profiling.refund_mirror_summary(raw_trips(spark, tables_dir))
