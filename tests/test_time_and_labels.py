"""Wall-clock keys, weekday numberings and labels."""

from __future__ import annotations

import datetime as dt

from meterline.functions import (
    day_name,
    hour_floor,
    hour_key,
    is_weekend,
    location_label,
    route_label,
    weekday_monday0,
    weekday_sunday0,
    weekday_sunday1,
)
from meterline.operators.star import dim_datetime
from tests.helpers import trip, trips_df


def test_keys_ignore_session_time_zone(spark):
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([(dt.datetime(2023, 3, 12, 2, 30),)], "ts timestamp_ntz")
        row = df.select(hour_key("ts").alias("k"), hour_floor("ts").alias("h")).collect()[0]
        assert row.k == "2023031202"
        assert row.h == dt.datetime(2023, 3, 12, 2, 0)
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def test_weekday_numberings_on_a_sunday(spark):
    df = spark.createDataFrame([(dt.datetime(2023, 1, 1, 9, 0),), (None,)], "ts timestamp_ntz")
    rows = df.select(
        weekday_sunday1("ts").alias("s1"),
        weekday_sunday0("ts").alias("s0"),
        weekday_monday0("ts").alias("m0"),
        day_name(weekday_sunday0("ts")).alias("name"),
        is_weekend("ts").alias("we"),
    ).collect()
    assert tuple(rows[0]) == (1, 0, 6, "Sunday", True)
    assert rows[1].we is False


def test_hour_dimension_across_midnight(spark):
    df = trips_df(
        spark,
        [trip(tpep_pickup_datetime=dt.datetime(2022, 12, 31, 23, 50), tpep_dropoff_datetime=dt.datetime(2023, 1, 1, 2, 5))],
    )
    rows = sorted(dim_datetime(df).collect(), key=lambda r: r.datetime_id)
    assert [(r.datetime_id, r.weekday, r.is_weekend) for r in rows] == [("2022123123", 7, True), ("2023010102", 1, True)]


def test_labels_keep_nulls(spark):
    df = spark.createDataFrame([("A", "B"), ("A", None)], "z string, b string")
    rows = df.select(location_label("z", "b").alias("l"), route_label("z", "b").alias("r")).collect()
    assert rows[0].l == "A (B)" and rows[0].r == "A to B"
    assert rows[1].l is None and rows[1].r is None


def test_trip_minutes_are_wall_clock_across_a_clock_change(spark):
    from meterline.operators.reports import trip_duration_quantiles
    from tests.helpers import trip, trips_df

    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        start = dt.datetime(2023, 3, 12, 1, 50)
        rows = [
            trip(tpep_pickup_datetime=start, tpep_dropoff_datetime=start + dt.timedelta(minutes=80)),
            trip(tpep_pickup_datetime=start, tpep_dropoff_datetime=start + dt.timedelta(minutes=40, seconds=30)),
        ]
        row = trip_duration_quantiles(trips_df(spark, rows)).collect()[0]
        assert (row.p50_minutes, row.p90_minutes, row.trip_count) == (40.5, 80.0, 2)
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
