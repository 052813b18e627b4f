"""Each job with an independent SQL statement returns the same bag of rows as DuckDB."""

from __future__ import annotations

import pytest

from meterline.plans import cleaning, model, reports, streams, warehouse
from meterline.plans import expected_sql as sql
from tests.conftest import bag, duck, tables

CASES = [
    ("read_raw_trips", cleaning.read_raw_trips, sql.READ_RAW_TRIPS_SQL),
    ("filter_valid_trips", cleaning.filter_valid_trips, sql.FILTER_VALID_TRIPS_SQL),
    ("price_per_mile", cleaning.price_per_mile, sql.PRICE_PER_MILE_SQL),
    ("filter_rate_rules", cleaning.filter_rate_rules, sql.FILTER_RATE_RULES_SQL),
    ("distance_cutoff_exact", cleaning.distance_cutoff_exact, sql.DISTANCE_CUTOFF_EXACT_SQL),
    ("trim_distance_outliers", cleaning.trim_distance_outliers, sql.TRIM_DISTANCE_OUTLIERS_SQL),
    ("rejection_reasons", cleaning.rejection_reasons, sql.REJECTION_REASONS_SQL),
    ("quarantine_rejected_trips", cleaning.quarantine_rejected_trips, sql.QUARANTINE_REJECTED_TRIPS_SQL),
    ("build_dim_datetime", warehouse.build_dim_datetime, sql.BUILD_DIM_DATETIME_SQL),
    ("insert_new_hours", warehouse.insert_new_hours, sql.BUILD_DIM_DATETIME_SQL),
    ("build_fact_trips", warehouse.build_fact_trips, sql.BUILD_FACT_TRIPS_SQL),
    ("load_zone_dimension", warehouse.load_zone_dimension, sql.LOAD_ZONE_DIMENSION_SQL),
    ("check_foreign_keys", warehouse.check_foreign_keys, sql.CHECK_FOREIGN_KEYS_SQL),
    ("tip_by_payment_type", reports.tip_by_payment_type, sql.TIP_BY_PAYMENT_TYPE_SQL),
    ("pickup_heatmap_matrix", reports.pickup_heatmap_matrix, sql.PICKUP_HEATMAP_MATRIX_SQL),
    ("hourly_zone_demand", reports.hourly_zone_demand, sql.HOURLY_ZONE_DEMAND_SQL),
    ("monthly_rate_mix", reports.monthly_rate_mix, sql.MONTHLY_RATE_MIX_SQL),
    ("pickup_heatmap_by_month", reports.pickup_heatmap_by_month, sql.PICKUP_HEATMAP_BY_MONTH_SQL),
    ("top_routes_by_month", reports.top_routes_by_month, sql.TOP_ROUTES_BY_MONTH_SQL),
    ("duplicate_trips", reports.duplicate_trips, sql.DUPLICATE_TRIPS_SQL),
    ("late_trips", reports.late_trips, sql.LATE_TRIPS_SQL),
    ("column_null_profile", reports.column_null_profile, sql.COLUMN_NULL_PROFILE_SQL),
    ("table_shape", reports.table_shape, sql.TABLE_SHAPE_SQL),
    ("fare_features", model.fare_features, sql.FARE_FEATURES_SQL),
    ("fare_component_mismatch", reports.fare_component_mismatch, sql.FARE_COMPONENT_MISMATCH_SQL),
    ("trip_duration_quantiles", reports.trip_duration_quantiles, sql.TRIP_DURATION_QUANTILES_SQL),
    ("airport_trips", reports.airport_trips, sql.AIRPORT_TRIPS_SQL),
    ("refund_mirror_summary", reports.refund_mirror_summary, sql.REFUND_MIRROR_SUMMARY_SQL),
    ("stream_clean_trips", streams.stream_clean_trips, sql.FILTER_RATE_RULES_SQL),
    ("stream_hourly_pickups", streams.stream_hourly_pickups, sql.HOURLY_VALID_PICKUPS_SQL),
    ("stream_zone_counts", streams.stream_zone_counts, sql.RATE_RULED_PICKUP_ZONES_SQL),
    ("stream_late_trips", streams.stream_late_trips, sql.LATE_TRIPS_SQL),
]

# The odd tables carry nulls, repeated rows and repeated keys; a subset of jobs runs there too.
ODD_CASES = {
    "read_raw_trips",
    "filter_rate_rules",
    "distance_cutoff_exact",
    "rejection_reasons",
    "build_fact_trips",
    "build_dim_datetime",
    "duplicate_trips",
    "late_trips",
    "column_null_profile",
    "check_foreign_keys",
    "fare_component_mismatch",
    "trip_duration_quantiles",
    "airport_trips",
    "refund_mirror_summary",
    "stream_late_trips",
}


@pytest.mark.parametrize("name,job,statement", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql_sf001(spark, name, job, statement):
    folder = tables("sf0.01")
    got = job(spark, folder).collect()
    assert bag(got) == bag(duck(statement, folder))


@pytest.mark.parametrize(
    "name,job,statement", [c for c in CASES if c[0] in ODD_CASES], ids=sorted(ODD_CASES, key=[c[0] for c in CASES].index)
)
def test_job_matches_sql_odd(spark, name, job, statement):
    folder = tables("odd")
    got = job(spark, folder).collect()
    assert bag(got) == bag(duck(statement, folder))


@pytest.mark.parametrize("name", ["pickup_heatmap_matrix"])
def test_ordered_reports_keep_sql_order(spark, name):
    folder = tables("sf0.01")
    job = {c[0]: c[1] for c in CASES}[name]
    statement = {c[0]: c[2] for c in CASES}[name]
    got = [tuple(r) for r in job(spark, folder).collect()]
    assert got == [tuple(r) for r in duck(statement, folder)]


ZONE_SENSITIVE = [
    "build_dim_datetime",
    "build_fact_trips",
    "hourly_zone_demand",
    "late_trips",
    "pickup_heatmap_matrix",
    "pickup_heatmap_by_month",
    "fare_features",
    "trip_duration_quantiles",
]


@pytest.mark.parametrize("name", ZONE_SENSITIVE)
def test_time_jobs_ignore_the_session_time_zone(spark, name):
    """Wall-clock results stay the same under a zone with a daylight-saving change and ANSI off."""
    job = {c[0]: c[1] for c in CASES}[name]
    statement = {c[0]: c[2] for c in CASES}[name]
    folder = tables("sf0.01")
    zone, ansi = spark.conf.get("spark.sql.session.timeZone"), spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        got = job(spark, folder).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
        spark.conf.set("spark.sql.ansi.enabled", ansi)
    assert bag(got) == bag(duck(statement, folder))
