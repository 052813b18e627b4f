"""Report semantics on small hand-made facts."""

from __future__ import annotations

import datetime as dt

from meterline.operators import reports as ops
from meterline.operators.star import dim_datetime, dim_location, dim_payment_type, dim_rate_code, fact_trips
from meterline.schemas import DAY_NAMES_MONDAY_FIRST
from tests.helpers import trip, trips_df


def _zones(spark, rows):
    return spark.createDataFrame(rows, "LocationID int, Borough string, Zone string, service_zone string")


def test_zone_ids_sharing_a_name_merge(spark):
    zones = dim_location(_zones(spark, [(56, "Q", "Corona", "Boro Zone"), (57, "Q", "Corona", "Boro Zone"), (7, "Q", "Astoria", "x")]))
    facts = fact_trips(trips_df(spark, [trip(PULocationID=56, DOLocationID=7), trip(PULocationID=57, DOLocationID=7)]))
    by_zone = ops.trips_by_zone(facts, zones, "pickup").collect()
    assert [(r.zone, r.trip_count, r.location_full) for r in by_zone] == [("Corona", 2, "Corona (Q)")]
    routes = ops.trips_by_route(facts, zones).collect()
    assert [(r.pickup_zone, r.dropoff_zone, r.trip_count) for r in routes] == [("Corona", "Astoria", 2)]


def test_heatmap_matrix_has_seven_rows_with_nulls(spark):
    monday = dt.datetime(2023, 1, 9, 8, 15)
    clean = trips_df(spark, [trip(tpep_pickup_datetime=monday, tpep_dropoff_datetime=monday + dt.timedelta(minutes=5))] * 3)
    heat = ops.pickup_heatmap(fact_trips(clean), dim_datetime(clean))
    matrix = ops.pickup_heatmap_matrix(heat).collect()
    assert [r.day_name for r in matrix] == DAY_NAMES_MONDAY_FIRST
    assert matrix[0]["8"] == 3
    others = [matrix[d][str(h)] for d in range(7) for h in range(24) if (d, h) != (0, 8)]
    assert all(v is None for v in others)


def test_top_k_breaks_ties_by_name_under_any_partitioning(spark):
    zones = dim_location(_zones(spark, [(i, "B", f"Zone {chr(76 - i)}", "x") for i in range(1, 13)]))
    facts = fact_trips(trips_df(spark, [trip(PULocationID=i) for i in range(1, 13)]))
    expected = sorted(f"Zone {chr(76 - i)}" for i in range(1, 13))[:10]
    for parts in (1, 3, 7):
        top = ops.top_zones(facts.repartition(parts), zones, "pickup", 10).collect()
        assert [r.zone for r in top] == expected


def test_top_k_puts_null_names_first_on_ties(spark):
    zones = dim_location(_zones(spark, [(1, "B", None, "x"), (2, "B", "A", "x")]))
    facts = fact_trips(trips_df(spark, [trip(PULocationID=1), trip(PULocationID=2)]))
    top = ops.top_zones(facts, zones, "pickup", 10).collect()
    assert [r.zone for r in top] == [None, "A"]
    assert top[0].location_full is None


def test_route_fare_summary_averages_ignore_nulls(spark):
    zones = dim_location(_zones(spark, [(1, "B", "A", "x"), (2, "B", "C", "x")]))
    facts = fact_trips(
        trips_df(spark, [trip(PULocationID=1, DOLocationID=2, tip_amount=None), trip(PULocationID=1, DOLocationID=2, tip_amount=4.0)])
    )
    row = ops.route_fare_summary(facts, zones).collect()[0]
    assert row.trip_count == 2 and row.avg_tip_amount == 4.0


def test_heatmap_and_route_summary_over_several_trips(spark):
    """Hours of a skipped daylight-saving hour stay, cells ascend, and each direction has its own averages."""
    starts = [dt.datetime(2023, 3, 12, 2, 30), dt.datetime(2023, 3, 12, 2, 59), dt.datetime(2023, 3, 11, 23, 0), dt.datetime(2023, 3, 19, 2, 0)]
    ends = [(1, 2), (1, 2), (2, 1), (1, 1)]
    rows = [trip(tpep_pickup_datetime=t, tpep_dropoff_datetime=t + dt.timedelta(minutes=5), PULocationID=a, DOLocationID=b, total_amount=10.0 + i, trip_distance=1.0 + i, tip_amount=float(i)) for i, (t, (a, b)) in enumerate(zip(starts, ends))]
    clean = trips_df(spark, rows)
    for hours in (None, dim_datetime(clean)):
        heat = [tuple(r) for r in ops.pickup_heatmap(fact_trips(clean), hours).collect()]
        assert heat == [(0, 2, 3, "Sunday"), (6, 23, 1, "Saturday")]
    zones = dim_location(_zones(spark, [(1, "B", "A", "x"), (2, "B", "C", "x")]))
    found = {(r.pickup_zone, r.dropoff_zone): tuple(r)[2:] for r in ops.route_fare_summary(fact_trips(clean), zones).collect()}
    assert found == {("A", "C"): (2, 10.5, 1.5, 0.5), ("C", "A"): (1, 12.0, 3.0, 2.0), ("A", "A"): (1, 13.0, 4.0, 3.0)}


def test_table_shape_and_preview(spark):
    facts = fact_trips(trips_df(spark, [trip()] * 7))
    assert ops.table_shape(facts, "f").collect()[0].n_rows == 7
    assert ops.preview(facts, 5).count() == 5


def test_duplicates_treat_signed_zero_and_nan_as_equal(spark):
    from meterline.operators.profiling import duplicate_trips

    rows = [trip(tolls_amount=0.0), trip(tolls_amount=-0.0), trip(tip_amount=float("nan")), trip(tip_amount=float("nan")), trip(tip_amount=9.0)]
    df = trips_df(spark, rows)
    assert [r.copies for r in duplicate_trips(df).collect()] == [2, 2]


def test_refund_mirrors_match_by_count_not_pairs(spark):
    from meterline.operators.profiling import MIRRORED_AMOUNTS, refund_mirror_summary

    original = trip(tolls_amount=0.0, payment_type=1)
    mirror = trip(**{c: -original[c] for c in MIRRORED_AMOUNTS}, payment_type=4)
    lone = trip(**{c: -original[c] for c in MIRRORED_AMOUNTS}, payment_type=3, trip_distance=9.0)
    df = trips_df(spark, [original, original, mirror, mirror, mirror, lone])
    row = refund_mirror_summary(df).collect()[0]
    assert (row.mirror_rows, row.matched_rows, row.unmatched_rows) == (4, 2, 2)


def test_counts_by_description_zone_and_route(spark):
    zones = dim_location(_zones(spark, [(3, "Harbour", "Old Pier", "Ring"), (4, "Uplands", "Rise", "Core")]))
    there = trip(PULocationID=3, DOLocationID=4, RatecodeID=1.0, payment_type=1)
    back = trip(PULocationID=4, DOLocationID=3, RatecodeID=2.0, payment_type=2)
    facts = fact_trips(trips_df(spark, [there, there, there, back, trip(PULocationID=99, DOLocationID=4, payment_type=0)]))
    detail = ops.payment_detail(facts, dim_payment_type(spark)).collect()
    assert sorted(r.payment_type_id for r in detail) == [1, 1, 1, 2]  # payment type 0 has no description
    assert [r.trip_count for r in ops.trips_by_rate_code(facts, dim_rate_code(spark)).collect()] == [4, 1]
    dropoffs = {r.location_full: r.trip_count for r in ops.trips_by_zone(facts, zones, "dropoff").collect()}
    assert dropoffs == {"Rise (Uplands)": 4, "Old Pier (Harbour)": 1}
    assert [(r.route, r.trip_count) for r in ops.top_routes(facts, zones).collect()] == [("Old Pier to Rise", 3), ("Rise to Old Pier", 1)]
    assert [r.zone for r in ops.top_zones(facts, zones, "pickup", k=1).collect()] == ["Old Pier"]
