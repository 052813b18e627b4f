"""Boundary rows of the validity and rate rules, and the outlier cutoff."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from meterline.operators import cleaning as ops
from meterline.sources.trips import RawSchemaError, conform_raw_trips
from tests.helpers import START, trip, trips_df

NAN = float("nan")

# case, distance, total, passengers, minutes, rate, expected outcome
BOUNDARIES = [
    ("ordinary", 2, 15, 1, 10, 1, "keep"),
    ("distance on the bound", 0.1, 15, 1, 10, 5, "invalid"),
    ("zero distance", 0, 15, 1, 10, 1, "invalid"),
    ("total on the bound", 1, 2.5, 1, 10, 1, "invalid"),
    ("refund", 2, -15, 1, 10, 3, "invalid"),
    ("no passengers", 2, 15, 0, 10, 1, "invalid"),
    ("null passengers", 2, 15, None, 10, 1, "invalid"),
    ("zero duration", 2, 15, 1, 0, 1, "invalid"),
    ("exactly 2 per mile", 5, 10, 1, 10, 1, "rate_rule"),
    ("exactly 25 per mile", 1, 25, 1, 10, 1, "rate_rule"),
    ("flat fare lower bound", 18, 50, 1, 40, 2, "rate_rule"),
    ("flat fare ignores per-mile price", 1, 70, 1, 40, 2, "keep"),
    ("flat fare upper bound", 18, 150, 1, 40, 2, "rate_rule"),
    ("just under the cap", 30, 499.99, 1, 60, 4, "keep"),
    ("on the cap", 30, 500, 1, 60, 5, "rate_rule"),
    ("group ride", 2, 15, 1, 10, 6, "rate_rule"),
    ("unknown rate", 2, 15, 1, 10, 99, "rate_rule"),
    ("null rate", 2, 15, 1, 10, None, "rate_rule"),
    ("fractional rate", 2, 15, 1, 10, 1.5, "rate_rule"),
    ("NaN total", 2, NAN, 1, 10, 3, "rate_rule"),
    ("NaN distance", NAN, 70, 1, 10, 2, "keep"),
    ("NaN passengers", 2, 15, NAN, 10, 1, "keep"),
]


def _row(distance, total, passengers, minutes, rate):
    return trip(
        trip_distance=None if distance is None else float(distance),
        total_amount=float(total),
        passenger_count=None if passengers is None else float(passengers),
        tpep_dropoff_datetime=START + dt.timedelta(minutes=minutes),
        RatecodeID=None if rate is None else float(rate),
    )


@pytest.mark.parametrize("case,distance,total,passengers,minutes,rate,expected", BOUNDARIES, ids=[b[0] for b in BOUNDARIES])
def test_boundary_rows(spark, case, distance, total, passengers, minutes, rate, expected):
    df = trips_df(spark, [_row(distance, total, passengers, minutes, rate)])
    valid = ops.filter_valid_trips(df).count() == 1
    ruled = ops.rate_ruled_trips(df).count() == 1
    outcome = "invalid" if not valid else ("rate_rule" if not ruled else "keep")
    assert outcome == expected


def test_price_per_mile_never_fails_on_zero_distance(spark):
    df = trips_df(spark, [trip(trip_distance=0.0), trip(trip_distance=None), trip(total_amount=None)])
    assert [r.price_per_mile for r in ops.with_price_per_mile(df).collect()] == [None, None, None]


def test_cutoff_drops_rows_at_or_above_quantile(spark):
    rows = [trip(trip_distance=float(d), total_amount=float(d) * 5) for d in range(1, 1001)]
    clean, cutoffs = ops.clean_trips(trips_df(spark, rows), exact=True)
    assert cutoffs.collect()[0].cutoff == 997.0
    assert clean.count() == 996


def test_all_equal_distances_keep_nothing(spark):
    rows = [trip(trip_distance=3.0, total_amount=20.0) for _ in range(5)]
    clean, _ = ops.clean_trips(trips_df(spark, rows), exact=True)
    assert clean.count() == 0


def test_empty_input_gives_no_rows_and_no_cutoff(spark):
    clean, cutoffs = ops.clean_trips(trips_df(spark, []), exact=True)
    assert clean.count() == 0 and cutoffs.count() == 0


def test_months_are_cleaned_alone(spark):
    jan = [trip(trip_distance=float(d), total_amount=float(d) * 5) for d in range(1, 101)]
    feb = [trip(trip_distance=float(d) / 10, total_amount=float(d) / 2 + 3, source_month="2023-02") for d in range(2, 52)]
    together, _ = ops.clean_trips(trips_df(spark, jan + feb), exact=True)
    alone_jan, _ = ops.clean_trips(trips_df(spark, jan), exact=True)
    alone_feb, _ = ops.clean_trips(trips_df(spark, feb), exact=True)
    assert together.count() == alone_jan.count() + alone_feb.count()


def test_approximate_cutoff_rank_within_bound(spark):
    rows = [trip(trip_distance=float(d) / 7, total_amount=float(d) / 7 * 5 + 1) for d in range(1, 5001)]
    df = trips_df(spark, rows)
    ruled = ops.rate_ruled_trips(df)
    values = sorted(r.trip_distance for r in ruled.select("trip_distance").collect())
    cut = ops.distance_cutoffs(ruled, exact=False).collect()[0].cutoff
    n = len(values)
    positions = [i + 1 for i, v in enumerate(values) if v == cut]
    assert positions and min(abs(p / n - 0.997) for p in positions) <= 0.001 + 1 / n


def test_classify_and_quarantine_partition_raw_rows(spark):
    rows = [_row(*b[1:6]) for b in BOUNDARIES] * 2
    df = trips_df(spark, rows)
    _, cutoffs = ops.clean_trips(df, exact=True)
    classified = ops.classify_rows(df, cutoffs)
    assert classified.count() == df.count()
    reasons = {r.reason for r in classified.select("reason").collect()}
    assert reasons <= {"invalid", "rate_rule", "distance_outlier", "kept"}


def test_schema_check_fails_before_reading_rows(spark):
    df = trips_df(spark, [trip()]).drop("trip_distance")
    with pytest.raises(RawSchemaError):
        conform_raw_trips(df)
    bad = trips_df(spark, [trip()]).withColumn("total_amount", F.lit("x"))
    with pytest.raises(RawSchemaError):
        conform_raw_trips(bad)


def test_conform_converts_types_without_changing_values(spark):
    df = trips_df(spark, [trip()]).withColumn("passenger_count", F.lit(2).cast("int")).withColumn(
        "PULocationID", F.lit(7.0)
    )
    out = conform_raw_trips(df).collect()[0]
    assert out.passenger_count == 2.0 and out.PULocationID == 7
    assert dict(conform_raw_trips(df).dtypes)["PULocationID"] == "bigint"


def test_every_delivered_file_is_checked(spark, tmp_path):
    """A later file without a total stops the read; files that differ in numeric types are read together."""
    from meterline.sources.trips import RawSchemaError, read_raw_trips

    whole = trips_df(spark, [trip(total_amount=9.0), trip(passenger_count=2.0)]).drop("source_month")
    folder = tmp_path / "trips"
    whole.coalesce(1).write.parquet(str(folder / "trips_2023-01"))
    counted = whole.withColumn("passenger_count", F.col("passenger_count").cast("int")).withColumn("VendorID", F.col("VendorID").cast("double"))
    counted.coalesce(1).write.parquet(str(folder / "trips_2023-02"))
    rows = read_raw_trips(spark, str(folder) + "/*").collect()
    assert sorted((r.source_month, r.VendorID, r.passenger_count) for r in rows) == [("2023-01", 1, 1.0), ("2023-01", 1, 2.0), ("2023-02", 1, 1.0), ("2023-02", 1, 2.0)]
    whole.drop("total_amount").write.parquet(str(folder / "trips_2023-03"))
    with pytest.raises(RawSchemaError, match="trips_2023-03.*total_amount"):
        read_raw_trips(spark, str(folder) + "/*")
