"""Stored outputs: the zone CSV reader, cleaning reruns and month-by-month hour inserts."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from meterline.operators.star import hour_rows, trip_hours
from meterline.plans import cleaning, model
from meterline.plans.cleaning import read_classified, read_clean_trips, read_quarantine, run_cleaning
from meterline.plans.warehouse import Warehouse
from meterline.sources.trips import read_raw_trips
from meterline.sources.zones import read_zone_lookup
from tests.helpers import trip, trips_df


def test_zone_csv_keeps_text_exactly(spark):
    folder = tempfile.mkdtemp(prefix="zones-")
    path = os.path.join(folder, "taxi_zone_lookup.csv")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write('"LocationID","Borough","Zone","service_zone"\n')
        # Invented zones: a trailing space, quotes, an apostrophe, the text N/A, an empty field.
        fh.write('3,"Harbour","Old Pier ","Ring"\n')
        fh.write('4,"Harbour","The ""Hook""","Core"\n')
        fh.write('5,"Uplands","Miller\'s Rise","Ring"\n')
        fh.write('6,"Nowhere","N/A","N/A"\n')
        fh.write('7,"N/A","Beyond the River",\n')
    rows = {r.LocationID: r for r in read_zone_lookup(spark, path).collect()}
    assert rows[3].Zone.endswith(" ")
    assert rows[4].Zone == 'The "Hook"'
    assert rows[5].Zone == "Miller's Rise"
    assert rows[6].Zone == "N/A" and rows[7].Borough == "N/A"
    assert rows[7].service_zone is None


def _month(month, n):
    return [trip(trip_distance=1.0 + i / 10, total_amount=10.0 + i, source_month=month) for i in range(n)]


def test_cleaning_rerun_replaces_only_its_month(spark):
    out = tempfile.mkdtemp(prefix="clean-")
    raw = trips_df(spark, _month("2023-01", 40) + _month("2023-02", 30) + [trip(passenger_count=0.0)])
    run_cleaning(spark, raw, out, exact=True)
    first = {r.source_month: r.n for r in read_clean_trips(spark, out).groupBy("source_month").agg(F.count("*").alias("n")).collect()}
    run_cleaning(spark, raw.filter("source_month = '2023-02'"), out, exact=True)
    again = {r.source_month: r.n for r in read_clean_trips(spark, out).groupBy("source_month").agg(F.count("*").alias("n")).collect()}
    assert first == again
    total = read_clean_trips(spark, out).count() + read_quarantine(spark, out).count()
    assert total == raw.count()


@pytest.mark.parametrize("job", [cleaning.cleaning_report, model.evaluate_fare_model, cleaning.quarantine_rejected_trips])
def test_storing_cleaned_months_does_not_sort_them(spark, monkeypatch, job):
    """A sort would hold all rows of a task in memory; without one, each month keeps the order in which its rows are read."""
    tables_dir, out = tempfile.mkdtemp(prefix="tables-"), tempfile.mkdtemp(prefix="stored-")
    rows = [
        trip(VendorID=i, trip_distance=1.0 + i % 7, total_amount=8.0 + 4 * (i % 7) + i % 3, passenger_count=float(i % 4), source_month=f"2023-0{1 + i % 3}")
        for i in range(120)
    ]
    trips_df(spark, rows).coalesce(1).write.parquet(os.path.join(tables_dir, "yellow_trips.parquet"))
    monkeypatch.setattr("meterline.workspace.new_work_dir", lambda spark, name: out)
    job(spark, tables_dir).collect()
    stored = read_classified(spark, os.path.join(out, "clean") if job is model.evaluate_fare_model else out).collect()
    for month in range(3):
        assert [r.VendorID for r in stored if r.source_month == f"2023-0{1 + month}"] == list(range(month, 120, 3))


def test_hours_inserted_once_across_months_and_reruns(spark):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="wh-"))
    wh.create_if_absent()
    clean = trips_df(spark, _month("2023-01", 5) + _month("2023-02", 5))
    for month in ["2023-01", "2023-02", "2023-02"]:
        of_month = clean.filter(F.col("source_month") == month)
        wh.insert_hours(hour_rows(trip_hours(of_month)).withColumn("first_source_month", F.lit(month)))
    stored = wh.read_stored("dim_datetime").collect()
    assert len(stored) == len({r.datetime_id for r in stored}) == 1
    assert stored[0].first_source_month == "2023-01"


def test_month_comes_from_the_delivered_name_not_the_folder(spark):
    folder = os.path.join(tempfile.mkdtemp(prefix="run-1234-56-"), "1999-12")
    for month in ("2023-01", "2023-02"):
        trips_df(spark, _month(month, 3)).drop("source_month").write.parquet(os.path.join(folder, f"yellow_{month}.parquet"))
    rows = read_raw_trips(spark, [os.path.join(folder, f"yellow_{m}.parquet") for m in ("2023-01", "2023-02")])
    assert {(r.source_month, r["count"]) for r in rows.groupBy("source_month").count().collect()} == {("2023-01", 3), ("2023-02", 3)}


def test_cascade_empties_facts_when_sessions_replace_single_partitions(spark):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="wh-"))
    zones = spark.createDataFrame([(161, "B", "Z", "x"), (236, "B", "Y", "x")], "LocationID int, Borough string, Zone string, service_zone string")
    wh.load_months(trips_df(spark, _month("2023-01", 5)), zones)
    assert wh.table("fact_trips").count() == 5
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        wh.load_zones(zones, cascade=True)
    finally:
        spark.conf.unset("spark.sql.sources.partitionOverwriteMode")
    assert wh.table("fact_trips").count() == 0
