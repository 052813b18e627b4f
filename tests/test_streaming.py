"""Streaming jobs count each row once across restarts and late files."""

from __future__ import annotations

import os
import tempfile

from meterline.operators.cleaning import filter_valid_trips, rate_ruled_trips
from meterline.streaming import trips as st
from tests.helpers import trip, trips_df
import datetime as dt


def _write_file(spark, folder, name, rows):
    trips_df(spark, rows).coalesce(1).write.parquet(os.path.join(folder, name))


def _rows(month, n, hour):
    start = dt.datetime(2023, int(month[-2:]), 3, hour, 15)
    return [trip(tpep_pickup_datetime=start, tpep_dropoff_datetime=start + dt.timedelta(minutes=9), source_month=month,
                 trip_distance=1.0 + i / 10, total_amount=8.0 + i) for i in range(n)]


def test_restart_neither_loses_nor_repeats(spark):
    base = tempfile.mkdtemp(prefix="stream-")
    incoming = os.path.join(base, "incoming")
    os.makedirs(incoming)
    out, ck = os.path.join(base, "out"), os.path.join(base, "ck")
    hours_out, hours_ck = os.path.join(base, "hours"), os.path.join(base, "hours_ck")
    _write_file(spark, incoming, "m2", _rows("2023-02", 30, 8))
    files = os.path.join(incoming, "*")
    st.stream_clean_trips(st.read_trip_stream(spark, files, incoming), out, ck).awaitTermination()
    st.stream_hourly_pickups(st.read_trip_stream(spark, files, incoming), hours_out, hours_ck).awaitTermination()
    # A month arriving after a later one, with a repeated row, and a restart of both queries.
    _write_file(spark, incoming, "m1", _rows("2023-01", 20, 9) + _rows("2023-01", 1, 9))
    st.stream_clean_trips(st.read_trip_stream(spark, files, incoming), out, ck).awaitTermination()
    st.stream_hourly_pickups(st.read_trip_stream(spark, files, incoming), hours_out, hours_ck).awaitTermination()
    everything = trips_df(spark, _rows("2023-02", 30, 8) + _rows("2023-01", 20, 9) + _rows("2023-01", 1, 9))
    assert spark.read.parquet(out).count() == rate_ruled_trips(everything).count()
    counts = {r.hour_start.hour: r.trip_count for r in spark.read.parquet(hours_out).collect()}
    assert counts == {8: 30, 9: 21} and filter_valid_trips(everything).count() == 51


def test_monthly_load_resumes_and_replaces_redelivered_months(spark):
    base = tempfile.mkdtemp(prefix="stream-load-")
    incoming = os.path.join(base, "incoming")
    os.makedirs(incoming)
    zones = spark.createDataFrame(
        [(161, "B", "Hot", "Core Zone"), (236, "B", "Busy", "Core Zone")],
        "LocationID int, Borough string, Zone string, service_zone string",
    )
    files = os.path.join(incoming, "*")
    work, ck = os.path.join(base, "work"), os.path.join(base, "ck")
    jan, feb, mar = _rows("2023-01", 40, 8), _rows("2023-02", 30, 9), _rows("2023-03", 20, 10)
    _write_file(spark, incoming, "feb", feb)
    _write_file(spark, incoming, "jan", jan)
    st.stream_monthly_load(st.read_trip_stream(spark, files, incoming, 1), zones, work, ck).awaitTermination()
    from meterline.plans.warehouse import Warehouse

    stored = Warehouse(spark, os.path.join(work, "star"))
    january_first = stored.read_stored("fact_trips").filter("source_month = '2023-01'").count()
    assert january_first > 0
    # Restart: a new month arrives and January is delivered again.
    _write_file(spark, incoming, "mar", mar)
    _write_file(spark, incoming, "jan-again", jan)
    st.stream_monthly_load(st.read_trip_stream(spark, files, incoming, 1), zones, work, ck).awaitTermination()
    facts = stored.read_stored("fact_trips")
    per_month = {r.source_month: r.n for r in facts.groupBy("source_month").count().withColumnRenamed("count", "n").collect()}
    assert set(per_month) == {"2023-01", "2023-02", "2023-03"}
    assert per_month["2023-01"] == january_first and per_month["2023-03"] <= 20
    assert facts.select("trip_id").distinct().count() == facts.count()


def test_a_month_that_one_batch_holds_twice_is_loaded_from_its_newest_delivery(spark):
    """Both deliveries wait when the stream starts; each is a folder of several part files."""
    from meterline.plans.warehouse import Warehouse
    from meterline.sources.trips import read_raw_trips

    base = tempfile.mkdtemp(prefix="stream-twice-")
    incoming = os.path.join(base, "incoming")
    zones = spark.createDataFrame([(161, "B", "Hot", "Core Zone"), (236, "B", "Busy", "Core Zone")], "LocationID int, Borough string, Zone string, service_zone string")
    trips_df(spark, _rows("2023-01", 40, 8)).repartition(3).write.parquet(os.path.join(incoming, "z-first"))
    trips_df(spark, _rows("2023-02", 30, 8)).repartition(2).write.parquet(os.path.join(incoming, "february"))
    trips_df(spark, _rows("2023-01", 20, 9)).repartition(3).write.parquet(os.path.join(incoming, "a-corrected"))
    newest = read_raw_trips(spark, incoming, newest_only=True)
    assert {(r.source_month, r["count"]) for r in newest.groupBy("source_month").count().collect()} == {("2023-01", 20), ("2023-02", 30)}
    stream = st.read_trip_stream(spark, os.path.join(incoming, "*"), incoming)
    st.stream_monthly_load(stream, zones, base, os.path.join(base, "ck"), read_months=lambda months: newest.filter(newest.source_month.isin(months))).awaitTermination()
    january = Warehouse(spark, os.path.join(base, "star")).read_stored("fact_trips").filter("source_month = '2023-01'")
    assert {r[0][-2:] for r in january.select("pickup_datetime_id").collect()} == {"09"}


def test_repeated_trips_are_found_across_restarts_and_forgotten(spark):
    """Three months with a gap between them; the second one arrives in two files."""
    from meterline.streaming.redelivered import read_repeated_trips, stream_repeated_trips

    base = tempfile.mkdtemp(prefix="redelivered-")
    incoming, work = os.path.join(base, "incoming"), os.path.join(base, "work")
    os.makedirs(incoming)
    january = _rows("2023-01", 10, 8)
    moved = lambda rows, month: [{**r, "source_month": month} for r in rows]
    odd = trip(VendorID=None, tip_amount=float("nan"), source_month="2023-01")
    deliveries = [("a", [*january, odd]), ("b", moved(january[:3] + january[:1], "2023-03")), ("c", moved([odd, *_rows("2023-03", 2, 11) * 2], "2023-03")), ("d", moved(january, "2023-04"))]
    for name, rows in deliveries:
        _write_file(spark, incoming, name, rows)
        stream = st.read_trip_stream(spark, os.path.join(incoming, "*"), incoming)
        stream_repeated_trips(stream, work, os.path.join(base, "ck")).awaitTermination()
    found = read_repeated_trips(trips_df(spark, january), work).collect()
    count = {m: sum(r.source_month == m for r in found) for m in ("2023-01", "2023-03", "2023-04")}
    assert count == {"2023-01": 0, "2023-03": 5, "2023-04": 3}
    assert {(r.source_month, r.previous_month) for r in found} == {("2023-03", "2023-01"), ("2023-04", "2023-03")}
    kept = spark.read.parquet(os.path.join(work, "arrived")).filter("trip IS NOT NULL").select("source_month").distinct().collect()
    assert {r[0] for r in kept} == {"2023-03", "2023-04"}


def test_repeated_trips_are_compared_exactly_and_each_batch_is_read_once(spark, monkeypatch):
    """Signed zeros, NaN and nulls equal themselves, a hash that trips share proves nothing, and months may have odd names."""
    from meterline.streaming import redelivered

    base, reads = tempfile.mkdtemp(prefix="redelivered-"), spark.sparkContext.accumulator(0)
    incoming, work = os.path.join(base, "incoming"), os.path.join(base, "work")
    os.makedirs(incoming)
    same = [trip(extra=0.0, VendorID=None), trip(tip_amount=float("nan"))]
    again = [{**same[0], "extra": -0.0}, same[1], same[1]]
    only = [trip(trip_distance=7.0), {name: None for name in same[0]}]
    _write_file(spark, incoming, "a", [{**r, "source_month": m} for m, rows in (("2023: 01%", same + only[:1]), ("2023: 02%", again + only[1:])) for r in rows])
    _write_file(spark, incoming, "b", [])

    @redelivered.F.udf("string")
    def counted(month):
        reads.add(1)
        return month

    monkeypatch.setattr(redelivered.F, "xxhash64", lambda *_: redelivered.F.lit(1).cast("long"))
    stream = st.read_trip_stream(spark, os.path.join(incoming, "*"), incoming, max_files_per_trigger=1)
    stream = stream.withColumn("source_month", counted("source_month"))
    redelivered.stream_repeated_trips(stream, work, os.path.join(base, "ck")).awaitTermination()
    found = redelivered.read_repeated_trips(trips_df(spark, same), work).collect()
    assert sorted((str(r.extra), str(r.tip_amount), r.source_month, r.previous_month) for r in found) == [
        ("-0.0", "2.0", "2023: 02%", "2023: 01%"), *[("0.0", "nan", "2023: 02%", "2023: 01%")] * 2
    ]
    assert reads.value == 7


def test_a_saved_model_scores_arriving_trips_once(spark):
    from pyspark.sql import functions as F

    from meterline.streaming.fares import save_fare_model, stream_fare_predictions

    base = tempfile.mkdtemp(prefix="fares-")
    incoming, model, out = (os.path.join(base, n) for n in ("incoming", "model", "out"))
    os.makedirs(incoming)
    history = [{**r, "total_amount": 3.0 + 4 * r["trip_distance"]} for r in _rows("2023-01", 40, 8)]
    assert save_fare_model(trips_df(spark, history), model) == "2023-01"
    later = _rows("2023-02", 12, 8)
    for name, rows in (("a", history + later[:5]), ("b", [*later[5:], {**later[0], "PULocationID": None}])):
        _write_file(spark, incoming, name, rows)
        stream = st.read_trip_stream(spark, os.path.join(incoming, "*"), incoming)
        stream_fare_predictions(stream, model, "2023-01", out, os.path.join(base, "ck")).awaitTermination()
    found = spark.read.parquet(out)
    assert found.count() == rate_ruled_trips(trips_df(spark, later)).count() > 5
    assert found.filter(F.abs(F.col("Predicted") - 3 - 4 * F.col("trip_distance")) > 1e-3).count() == 0
