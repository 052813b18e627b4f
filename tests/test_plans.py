"""Physical plans: filters reach the scan, dimensions are broadcast, trips never funnel into one task."""

from __future__ import annotations

import pytest

from meterline.plans import cleaning, reports
from meterline.settings import cluster_settings
from tests.conftest import tables


@pytest.fixture(autouse=True)
def full_metadata(spark):
    previous = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    yield
    spark.conf.set("spark.sql.maxMetadataStringLength", previous)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_validity_bounds_are_pushed_to_the_scan(spark):
    plan = _plan(cleaning.filter_valid_trips(spark, tables("sf0.001")))
    assert "GreaterThan(trip_distance,0.1)" in plan
    assert "GreaterThan(total_amount,2.5)" in plan
    assert "GreaterThan(passenger_count,0.0)" in plan


def test_route_report_reads_only_needed_columns_and_broadcasts(spark):
    df = reports.top_routes(spark, tables("sf0.001"))
    plan = _plan(df)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    assert "TakeOrderedAndProject" in plan
    trip_scans = [line for line in plan.splitlines() if "yellow_trips" in line and "ReadSchema" in line]
    assert trip_scans
    assert all("fare_amount" not in line and "tip_amount" not in line for line in trip_scans)


@pytest.mark.parametrize(
    "job",
    [reports.trips_by_pickup_zone, reports.trips_by_route, reports.pickup_heatmap, reports.payment_detail],
)
def test_reports_aggregate_before_joining_and_keep_trips_spread(spark, job):
    plan = _plan(job(spark, tables("sf0.001")))
    assert "SinglePartition" not in plan
    assert "partial_count" in plan or job is reports.payment_detail


def test_clean_trips_join_the_month_cutoffs_by_broadcast(spark):
    plan = _plan(cleaning.trim_distance_outliers(spark, tables("sf0.001")))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    assert "SinglePartition" not in plan


def test_cluster_settings_size_partitions():
    s = cluster_settings(total_input_bytes=100 * 1024**4, cores=8000)
    assert int(s["spark.sql.shuffle.partitions"]) >= 800_000
    assert s["spark.sql.adaptive.skewJoin.enabled"] == "true"


def test_repeated_rows_semi_join_candidate_hashes_by_broadcast(spark):
    from meterline.operators.profiling import duplicate_trips
    from meterline.plans.inputs import raw_trips

    plan = _plan(duplicate_trips(raw_trips(spark, tables("sf0.001"))))
    assert "BroadcastHashJoin" in plan and "LeftSemi" in plan


def test_exact_quantile_takes_a_position_in_every_group(spark):
    from pyspark.sql import functions as F

    from meterline.operators.quantiles import exact_quantile_by

    base = spark.range(0, 1000).select((F.col("id") % 3).cast("string").alias("g"), F.col("id").cast("double").alias("v"))
    found = {r.g: (r.cutoff, r.n_equal, r.n_below) for r in exact_quantile_by(base, "v", 0.5, ["g"], rank=5).collect()}
    # Group 0 holds 0, 3, 6, 9, 12, ...: the fifth value is 12, four values lie below it.
    assert found == {"0": (12.0, 1, 4), "1": (13.0, 1, 4), "2": (14.0, 1, 4)}


def test_new_hours_are_made_distinct_before_repeated_keys_are_dropped(spark):
    """Otherwise every trip is sorted by its hour's key to find the first of each."""
    from meterline.operators.star import hour_rows, trip_hours
    from tests.helpers import trip, trips_df

    hours = hour_rows(trip_hours(trips_df(spark, [trip(), trip()]))).dropDuplicates(["datetime_id"])
    assert hours._jdf.queryExecution().optimizedPlan().toString().count("Aggregate") == 2
    assert sorted(r.datetime_id for r in hours.collect()) == ["2023011012"]


def test_newest_deliveries_are_found_without_sorting_trips(spark, tmp_path):
    from meterline.sources.trips import read_raw_trips
    from tests.helpers import trip, trips_df

    first, second = str(tmp_path / "first"), str(tmp_path / "second")
    trips_df(spark, [trip(), trip()]).write.parquet(first)
    assert "Join" not in _plan(read_raw_trips(spark, first, newest_only=True))
    trips_df(spark, [trip(VendorID=2)]).write.parquet(second)
    newest = read_raw_trips(spark, [first, second], newest_only=True)
    assert "SortAggregate" not in _plan(newest)
    assert [r.VendorID for r in newest.collect()] == [2]


def test_months_come_from_file_names_without_taking_paths_apart(spark, tmp_path):
    from meterline.sources.trips import read_raw_trips
    from tests.helpers import trip, trips_df

    file = str(tmp_path / "yellow_2023-02.parquet")
    trips_df(spark, [trip()]).drop("source_month").write.parquet(file)
    trips = read_raw_trips(spark, file)
    assert "split(" not in _plan(trips)
    assert [r.source_month for r in trips.collect()] == ["2023-02"]


def test_a_load_reads_its_staged_facts_once_for_hours_sizes_and_ids(spark, tmp_path, monkeypatch):
    from meterline.operators import integrity
    from meterline.plans import warehouse
    from tests.helpers import trip, trips_df

    seen, first_months, check = {}, warehouse.first_months, integrity.check_primary_keys

    def hours_of(facts):
        seen["hours"] = _plan(facts)
        return first_months(facts)

    def keys_of(tables):
        if "fact_trips" in tables:
            seen["ids"] = _plan(tables["fact_trips"][0])
        return check(tables)

    monkeypatch.setattr(warehouse, "first_months", hours_of)
    monkeypatch.setattr(integrity, "check_primary_keys", keys_of)
    zones = spark.createDataFrame([(161, "B", "Z", "S"), (236, "B", "Y", "S")], "LocationID int, Borough string, Zone string, service_zone string")
    rows = [trip(), trip(), trip(tpep_dropoff_datetime=None), trip(source_month="2023-02", PULocationID=None)]
    star = warehouse.Warehouse(spark, str(tmp_path / "star"))
    assert star.load_months(trips_df(spark, rows).repartition(3), zones) == [("2023-01", 3), ("2023-02", 1)]
    assert seen["hours"].count("/_staging/") == 0 and seen["ids"].count("/_staging/") == 1
    facts = star.read_stored("fact_trips").orderBy("trip_id").collect()
    assert [(r.trip_id, r.source_month) for r in facts] == [(1, "2023-01"), (2, "2023-01"), (3, "2023-01"), (4, "2023-02")]
    assert sum(r.dropoff_datetime_id is None for r in facts) == 1
    assert [tuple(r) for r in star.read_stored("dim_datetime").select("datetime_id", "first_source_month").collect()] == [("2023011012", "2023-01")]


def test_months_without_a_cutoff_are_sought_past_the_known_ones(spark, tmp_path):
    from meterline.plans.cleaning import other_months
    from tests.helpers import trip, trips_df

    trips_df(spark, [trip(source_month=m) for m in ("2023-01", "2023-02", "2023-02", None)]).write.parquet(str(tmp_path / "trips"))
    raw = spark.read.parquet(str(tmp_path / "trips"))
    assert "Or(IsNull(source_month),Not(EqualTo(source_month,2023-01)))" in _plan(other_months(raw, {"2023-01"}))
    found = lambda known: sorted(str(r[0]) for r in other_months(raw, known).collect())
    assert found({"2023-01"}) == ["2023-02", "None"] and found({"2023-01", None}) == ["2023-02"]
    assert found(set()) == ["2023-01", "2023-02", "None"] and found({None}) == ["2023-01", "2023-02"]
