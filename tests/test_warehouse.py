"""Warehouse loading: insert-if-absent, reloads, integrity reports, repeatable loads."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from meterline.operators import integrity
from meterline.operators.cleaning import clean_trips
from meterline.operators.keys import assign_dense_ids
from meterline.operators.star import dim_payment_type, fact_trips, first_months, insert_if_absent
from meterline.plans.cleaning import run_cleaning
from meterline.plans.warehouse import Warehouse, WarehouseLoadError
from tests.helpers import trip, trips_df


def _zones(spark, ids=range(1, 11)):
    return spark.createDataFrame([(i, "B", f"Z{i}", "Core Zone") for i in ids], "LocationID int, Borough string, Zone string, service_zone string")


def _clean(spark, n=30, month="2023-01"):
    rows = [trip(trip_distance=1.0 + i / 10, total_amount=10.0 + i, PULocationID=1 + i % 10, DOLocationID=1 + (i * 3) % 10, source_month=month) for i in range(n)]
    clean, _ = clean_trips(trips_df(spark, rows), exact=True)
    return clean


def test_insert_if_absent_keeps_existing_rows(spark):
    existing = spark.createDataFrame([(1, "old")], "k int, v string")
    incoming = spark.createDataFrame([(1, "new"), (7, "seven"), (7, "again")], "k int, v string")
    added = insert_if_absent(existing, incoming, "k").collect()
    assert [r.k for r in added] == [7]
    assert insert_if_absent(existing.unionByName(incoming.filter("k = 7").limit(1)), incoming, "k").count() == 0


def test_load_twice_replaces_facts_and_keeps_ids_unique(spark):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="wh-"))
    clean = _clean(spark)
    wh.load_months(clean, _zones(spark))
    first = wh.table("fact_trips").count()
    wh.load_months(clean, _zones(spark))
    facts = wh.table("fact_trips")
    assert facts.count() == first == clean.count()
    assert facts.select("trip_id").distinct().count() == first
    assert wh.table("dim_rate_code").count() == 7 and wh.table("dim_payment_type").count() == 6


def test_ids_continue_across_months(spark):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="wh-"))
    jan, feb = _clean(spark, 30, "2023-01"), _clean(spark, 20, "2023-02")
    wh.load_months(jan, _zones(spark))
    wh.load_months(feb)
    ids = sorted(r.trip_id for r in wh.table("fact_trips").collect())
    assert ids == list(range(1, len(ids) + 1))


def test_cascade_reload_empties_facts_only(spark):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="wh-"))
    wh.load_months(_clean(spark), _zones(spark))
    hours = wh.table("dim_datetime").count()
    wh.load_zones(_zones(spark), cascade=True)
    counts = {r.table_name: r.row_count for r in wh.row_counts().collect()}
    assert counts == {"fact_trips": 0, "dim_datetime": hours, "dim_location": 10, "dim_rate_code": 7, "dim_payment_type": 6}


def test_reload_that_orphans_facts_is_refused(spark):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="wh-"))
    wh.load_months(_clean(spark), _zones(spark))
    with pytest.raises(WarehouseLoadError):
        wh.load_zones(_zones(spark, range(1, 5)))
    assert wh.table("dim_location").count() == 10


def test_unknown_payment_code_blocks_the_facts(spark):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="wh-"))
    clean = _clean(spark).withColumn("payment_type", F.lit(0).cast("long"))
    with pytest.raises(WarehouseLoadError) as failure:
        wh.load_months(clean, _zones(spark))
    assert wh.table("fact_trips").count() == 0
    report = failure.value.report.collect()
    assert [(r.column_name, r.key_value, r.trip_count) for r in report] == [("payment_type_id", "0", clean.count())]


def test_foreign_key_report_ignores_nulls(spark):
    facts = fact_trips(trips_df(spark, [trip(payment_type=0), trip(payment_type=None), trip(payment_type=1)]))
    dims = {
        "dim_datetime": spark.createDataFrame([], "datetime_id string"),
        "dim_location": spark.createDataFrame([(161,), (236,)], "location_id int"),
        "dim_rate_code": spark.createDataFrame([(1,)], "rate_code_id int"),
        "dim_payment_type": dim_payment_type(spark),
    }
    report = integrity.check_foreign_keys(facts, dims).filter("column_name = 'payment_type_id'").collect()
    assert [(r.key_value, r.trip_count) for r in report] == [("0", 1)]


def test_integer_rounding_and_type_report(spark):
    clean = trips_df(spark, [trip(passenger_count=v) for v in (1.5, 1.7, 2.5, float("nan"), 3e10)])
    facts = fact_trips(clean).collect()
    assert [r.passenger_count for r in facts] == [2, 2, 2, None, None]
    zones = _zones(spark).union(spark.createDataFrame([(99, "B" * 51, "Z", None)], "LocationID int, Borough string, Zone string, service_zone string"))
    keyed = clean.withColumn("pickup_datetime_id", F.lit("2023011012")).withColumn("dropoff_datetime_id", F.lit("2023011012"))
    report = {(r.table_name, r.column_name, r.problem): r.row_count for r in integrity.conform_fact_types(keyed, zones).collect()}
    assert report == {
        ("fact_trips", "passenger_count", "fraction"): 3,
        ("fact_trips", "passenger_count", "not_a_number"): 1,
        ("fact_trips", "passenger_count", "out_of_range"): 1,
        ("dim_location", "borough", "too_long"): 1,
    }


def test_primary_key_report(spark):
    dims = {"t": (spark.createDataFrame([(1,), (1,), (None,), (2,)], "k int"), "k")}
    report = {(r.key_value, r.violation, r.row_count) for r in integrity.check_primary_keys(dims).collect()}
    assert report == {(None, "null", 1), ("1", "duplicate", 2)}


def test_long_keys_are_proven_unique_by_range(spark):
    numbers = spark.range(-40_000, 100_000, numPartitions=5)
    assert integrity.numbers_are_unique(numbers, "id") and integrity.numbers_are_unique(numbers.limit(0), "id")
    spoilt = numbers.union(spark.createDataFrame([(-7,), (99_999,), (None,), (None,)], "id long"))
    report = {(r.key_value, r.violation, r.row_count) for r in integrity.check_primary_keys({"t": (spoilt, "id"), "u": (numbers, "id")}).collect()}
    assert report == {("-7", "duplicate", 2), ("99999", "duplicate", 2), (None, "null", 2)}


@pytest.mark.parametrize("parts", [1, 3, 8])
def test_dense_ids_under_any_partitioning(spark, parts):
    df = spark.range(0, 1000).withColumn("m", (F.col("id") % 3).cast("string")).repartition(parts)
    out = assign_dense_ids(df, start=5, id_column="trip_id", order_by=["m"]).collect()
    ids = sorted(r.trip_id for r in out)
    assert ids == list(range(5, 1005))
    by_month = {}
    for r in out:
        by_month.setdefault(r.m, []).append(r.trip_id)
    assert max(by_month["0"]) < min(by_month["1"]) and max(by_month["1"]) < min(by_month["2"])


def test_registered_tables_answer_sql(spark):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="wh-"))
    clean = _clean(spark, 30, "2023-01").unionByName(_clean(spark, 20, "2023-02"))
    wh.load_months(clean, _zones(spark))
    wh.register("star_test")
    total = spark.sql("SELECT count(*) AS n FROM star_test.fact_trips").collect()[0].n
    assert total == clean.count()
    one = spark.sql("SELECT count(*) AS n FROM star_test.fact_trips WHERE source_month = '2023-02'").collect()[0].n
    assert one == clean.filter("source_month = '2023-02'").count()
    by_code = spark.sql(
        "SELECT r.description, count(*) AS trip_count FROM star_test.fact_trips f "
        "JOIN star_test.dim_rate_code r ON f.rate_code_id = r.rate_code_id GROUP BY r.description"
    ).collect()
    assert sum(r.trip_count for r in by_code) == total


def test_values_the_types_cannot_hold_block_the_facts(spark):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="wh-"))
    clean = _clean(spark).withColumn("passenger_count", F.lit(1.5))
    with pytest.raises(WarehouseLoadError) as failure:
        wh.load_months(clean, _zones(spark))
    assert wh.table("fact_trips").count() == 0
    assert [(r.column_name, r.problem) for r in failure.value.report] == [("passenger_count", "fraction")]


def test_a_month_delivered_again_without_clean_trips_loses_its_facts(spark):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="wh-"))
    jan, feb = _clean(spark, 30, "2023-01"), _clean(spark, 20, "2023-02")
    wh.load_months(jan.unionByName(feb), _zones(spark))
    kept = wh.read_stored("fact_trips").filter("source_month = '2023-02'").count()
    wh.load_months(jan.limit(0), delivered=["2023-01"])
    assert {(r.source_month, r["count"]) for r in wh.read_stored("fact_trips").groupBy("source_month").count().collect()} == {("2023-02", kept)}


def test_zone_names_that_do_not_fit_are_refused(spark):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="wh-"))
    wh.create_if_absent()
    with pytest.raises(WarehouseLoadError):
        wh.load_zones(_zones(spark).withColumn("Zone", F.repeat(F.lit("x"), F.lit(101))))
    assert wh.table("dim_location").count() == 0


def test_a_month_without_ruled_trips_gets_a_null_cutoff(spark):
    out = tempfile.mkdtemp(prefix="clean-")
    run_cleaning(spark, trips_df(spark, [trip(trip_distance=1.0 + i / 10, source_month="2023-01") for i in range(9)]), out, exact=True)
    report = run_cleaning(spark, trips_df(spark, [trip(trip_distance=-1.0, source_month="2023-01")]), out, exact=True).collect()
    assert [(r.source_month, r.raw_rows, r.clean_rows, r.max_distance) for r in report] == [("2023-01", 1, 0, None)]


def test_dense_ids_sort_files_but_no_rows(spark):
    df = spark.range(0, 100).withColumn("m", (F.col("id") % 3).cast("string"))
    plan = assign_dense_ids(df, order_by=["m"])._jdf.queryExecution().executedPlan().toString()
    assert all("_file" in line for line in plan.splitlines() if "Sort [" in line)


def test_first_months_sort_no_facts(spark):
    facts = spark.createDataFrame(
        [("2023010100", "2023010101", "2023-02"), ("2023010101", None, "2023-01")],
        "pickup_datetime_id string, dropoff_datetime_id string, source_month string",
    )
    found = first_months(facts)
    assert sorted(map(tuple, found.collect())) == [("2023010100", "2023-02"), ("2023010101", "2023-01")]
    steps = [line for line in found._jdf.queryExecution().sparkPlan().toString().splitlines() if "Aggregate" in line]
    assert "HashAggregate" in steps[-1] and "SortAggregate" not in steps[-1]


def test_cleaning_stores_rows_without_sorting_them(spark, tmp_path):
    """Rows keep the order in which they were delivered."""
    rows = [trip(trip_distance=2.0 + i / 10 if i % 2 else 0.0, VendorID=i) for i in range(20)]
    run_cleaning(spark, trips_df(spark, rows).coalesce(1), str(tmp_path))
    (stored,) = (tmp_path / "classified_trips" / "source_month=2023-01").glob("*.parquet")
    assert [r.VendorID for r in spark.read.parquet(str(stored)).collect()] == list(range(20))
