"""Planning, finance and model jobs against plain Python versions; all trips built here are made up."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import random
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from meterline.operators import backtest, fleet, forecast, patterns, revenue
from meterline.operators.model import FEATURE_COLUMNS, LABEL, monthly_features
from meterline.plans import planning
from meterline.plans.cleaning import exact_clean_trips
from meterline.plans.report_store import ReportStore, refresh_reports
from tests.conftest import tables
from tests.helpers import START, trip, trips_df

MINUTE = dt.timedelta(minutes=1)


@pytest.fixture(scope="module")
def clean(spark):
    return exact_clean_trips(spark, tables("sf0.001")).cache()


def test_daily_peak_fleet_matches_a_count_at_every_moment(spark):
    pick = random.Random(1)
    spans = []
    for _ in range(150):
        start = START + pick.randint(0, 4000) * MINUTE
        spans.append((start, start + pick.choice([1, 5, 30, 240]) * MINUTE))
    spans += [(START + dt.timedelta(days=6), START + dt.timedelta(days=9)), (dt.datetime(2023, 1, 11), dt.datetime(2023, 1, 12)), *spans[:5]]
    want = {}
    days = {(a + dt.timedelta(days=n)).date() for a, b in spans for n in range((b - a).days + 2)}
    for day in days:
        midnight = dt.datetime.combine(day, dt.time())
        moments = [midnight, *[a for a, _ in spans if a.date() == day]]
        level = lambda t: sum(a <= t < b for a, b in spans)
        most = max(map(level, moments))
        if most:
            want[day] = (most, min(t for t in moments if level(t) == most))
    found = fleet.daily_peak_fleet(trips_df(spark, [trip(tpep_pickup_datetime=a, tpep_dropoff_datetime=b) for a, b in spans])).collect()
    assert {r.day: (r.peak_trips, r.peak_start) for r in found} == want
    assert fleet.daily_peak_fleet(trips_df(spark, [])).count() == 0


def test_shared_rides_are_the_largest_matching(spark):
    pick = random.Random(2)
    rows = [trip(tpep_pickup_datetime=START + pick.randint(0, 900) * MINUTE, PULocationID=pick.choice([1, 2, None]), DOLocationID=pick.choice([3, 4]), passenger_count=pick.choice([1.0, 2.0, 3.0])) for _ in range(250)]
    rows += [{**r, "source_month": "2023-02"} for r in rows[:40]]
    once = {tuple(v for k, v in r.items() if k != "source_month"): r for r in rows if r["passenger_count"] <= 2 and r["PULocationID"]}
    times = defaultdict(list)
    for r in once.values():
        times[r["PULocationID"], r["DOLocationID"]].append(r["tpep_pickup_datetime"])
    want = {}
    for route, own in times.items():
        best = [0, 0]
        own.sort()
        for i, t in enumerate(own[1:], 1):
            best.append(max(best[-1], best[-2] + (t - own[i - 1] <= 10 * MINUTE)))
        want[route] = (len(own), best[-1])
    found = fleet.shareable_trips(trips_df(spark, rows)).collect()
    assert {(r.PULocationID, r.DOLocationID): (r.trip_count, r.shared_pairs) for r in found} == want


def test_refunds_take_the_latest_free_charge(spark):
    pick = random.Random(3)
    rows = []
    for _ in range(400):
        sign = pick.choice([1, 1, -1])
        rows.append(trip(tpep_pickup_datetime=START + pick.randint(0, 300) * MINUTE, VendorID=pick.choice([1, 2, None]), trip_distance=pick.choice([1.0, 2.0, float("nan")]), total_amount=sign * pick.choice([10.0, 12.5]), PULocationID=1))
    key = lambda r: (r["VendorID"], r["trip_distance"], abs(r["total_amount"]))
    free, want = defaultdict(list), []
    for r in sorted(rows, key=lambda r: (r["tpep_pickup_datetime"], -r["total_amount"])):
        at, able = r["tpep_pickup_datetime"], r["VendorID"] is not None and r["trip_distance"] == r["trip_distance"]
        if r["total_amount"] > 0:
            free[key(r)].append(at)
            continue
        own = [t for t in free[key(r)] if at - t <= 60 * MINUTE] if able else []
        if own:
            free[key(r)].remove(max(own))
        want.append((r["VendorID"], str(r["trip_distance"]), r["total_amount"], at, max(own) if own else None))
    found = [(r.VendorID, str(r.trip_distance), r.total_amount, r.tpep_pickup_datetime, r.charge_pickup) for r in revenue.match_refunds(trips_df(spark, rows)).collect()]
    assert Counter(found) == Counter(want)


def test_revenue_adds_up_to_the_cent(spark):
    pick = random.Random(4)
    amounts = [0.005, -0.005, 0.004, 1.005, 12.345, -7.0, 0.0, None, float("nan"), float("inf"), 19.99]
    rows = [trip(total_amount=pick.choice(amounts), VendorID=pick.choice([1, None]), PULocationID=pick.choice([1, 2, 999, None]), source_month=pick.choice(["2023-01", "2023-02"])) for _ in range(300)]
    zones = spark.createDataFrame([(1, "A", "Z", "s"), (2, None, "Y", "s")], "LocationID int, Borough string, Zone string, service_zone string")
    want = defaultdict(lambda: [0, 0, Decimal(0), Decimal(0)])
    for r in rows:
        total = r["total_amount"]
        if total is None or not math.isfinite(total):
            continue
        cents = Decimal(str(total)).quantize(Decimal("0.01"), ROUND_HALF_UP)
        month, vendor, borough = r["source_month"], r["VendorID"], {1: "A"}.get(r["PULocationID"])
        for group in (("borough", month, vendor, borough), ("vendor", month, vendor, None), ("month", month, None, None), ("all", None, None, None)):
            if cents:
                want[group][cents < 0] += 1
                want[group][2 + (cents < 0)] += abs(cents)
    found = {tuple(r)[:4]: list(tuple(r)[4:8]) for r in revenue.monthly_revenue(trips_df(spark, rows), zones).collect()}
    assert found == dict(want)


def test_backtest_matches_models_fitted_month_by_month(spark, clean):
    rows = defaultdict(list)
    for r in monthly_features(clean).collect():
        rows[r.source_month].append([1.0, *[float(r[c]) for c in FEATURE_COLUMNS], r[LABEL]])
    found = {r.source_month: r for r in backtest.backtest_fare_model(monthly_features(clean)).collect()}
    months = sorted(rows)
    assert sorted(found) == months[1:]
    for i, month in enumerate(months[1:], 1):
        past, now = np.array([x for m in months[:i] for x in rows[m]]), np.array(rows[month])
        error = now[:, :-1] @ np.linalg.lstsq(past[:, :-1], past[:, -1])[0] - now[:, -1]
        got = found[month]
        assert (got.n_train, got.n_test, got.passed) == (len(past), len(now), got.rmse < 10)
        assert got.rmse == pytest.approx(np.sqrt((error**2).mean()), rel=1e-7) and got.mean_error == pytest.approx(error.mean(), abs=1e-7)


def test_drift_is_the_largest_gap_between_shares(spark, clean):
    rows = defaultdict(lambda: defaultdict(list))
    features = monthly_features(clean)
    for r in features.collect():
        for c in (*FEATURE_COLUMNS, LABEL):
            rows[r.source_month][c].append(float(r[c]))
    found = {(r.source_month, r.feature): (r.previous_month, r.n_rows, r.n_previous, round(r.drift, 12)) for r in backtest.feature_drift(features).collect()}
    want = {}
    for old, new in itertools.pairwise(sorted(rows)):
        for c in (*FEATURE_COLUMNS, LABEL):
            a, b = np.sort(rows[old][c]), np.sort(rows[new][c])
            at = np.union1d(a, b)
            gap = np.abs(np.searchsorted(a, at, "right") / len(a) - np.searchsorted(b, at, "right") / len(b)).max()
            want[new, c] = (old, len(b), len(a), round(float(gap), 12))
    assert found == want


def test_forecasts_and_quotes_beat_their_baselines(spark):
    folder = tables("sf0.01")
    rows = planning.forecast_zone_demand(spark, folder).collect()
    assert len(rows) == 265 * 168 == len({(r.location_id, r.hour_start) for r in rows})
    assert sum((r.predicted - r.actual) ** 2 for r in rows) < sum((r.baseline - r.actual) ** 2 for r in rows)
    quotes = planning.quote_trips(spark, folder).collect()
    for measure in ("minutes", "total"):
        miss = lambda kind: sum(abs(r[f"{kind}_{measure}"] - r[f"actual_{measure}"]) for r in quotes)
        assert miss("quoted") <= 0.8 * miss("baseline") and min(r[f"quoted_{measure}"] for r in quotes) >= 0


def test_extreme_trips_are_the_oddest(spark):
    rows = planning.score_odd_trips(spark, tables("sf0.01")).collect()
    extreme = [r.tpep_dropoff_datetime - r.tpep_pickup_datetime >= dt.timedelta(days=1) or r.trip_distance > 500 for r in rows]
    usual = np.quantile([r.odd_score for r, e in zip(rows, extreme, strict=True) if not e], 0.98)
    caught = [r.odd_score > usual for r, e in zip(rows, extreme, strict=True) if e]
    assert caught and np.mean(caught) >= 0.9 and all(0 <= r.odd_score <= 1 for r in rows)
    odd = trips_df(spark, [trip(total_amount=float("nan")), trip(trip_distance=float("inf")), trip(), trip()])
    assert sorted(r.odd_score for r in patterns.odd_scores(odd).collect()) == [0.0, 0.0, 1.0, 1.0]


def test_patterns_match_a_count_of_all_combinations(spark, clean):
    names = list(patterns.ATTRIBUTES)
    seen, total = Counter(), 0
    for r in clean.collect():
        values = {**r.asDict(), "pickup_hour": r.tpep_pickup_datetime.hour}
        total += 1
        held = [(n, values[n]) for n in names if values[n] is not None]
        seen.update(c for size in range(1, 6) for c in itertools.combinations(held, size))
    want = {}
    for pattern, n in seen.items():
        if len(pattern) > 1 and n * 1000 >= total:
            chance = math.prod(seen[(one,)] / total for one in pattern)
            want[tuple(dict(pattern).get(c) for c in names)] = (n, round(n / total / chance, 9))
    found = {tuple(r[c] for c in names): (r.trip_count, round(r.lift, 9)) for r in patterns.frequent_patterns(clean).collect()}
    assert found == want


def test_airport_profile_takes_values_at_their_ranks(spark):
    pick = random.Random(6)
    zones = spark.createDataFrame([(1, "B", "One", "Airports"), (2, "B", "Two", "Airports"), (3, "B", "Town", "Core Zone")], "LocationID int, Borough string, Zone string, service_zone string")
    rows = [trip(PULocationID=pick.choice([1, 2, 3]), DOLocationID=pick.choice([1, 2, 3]), RatecodeID=pick.choice([1.0, 2.0]), fare_amount=pick.choice([None, float("nan"), 5.0, 7.5, 9.0]), trip_distance=pick.random()) for _ in range(300)]
    groups = defaultdict(list)
    for r in rows:
        for zone in {r["PULocationID"], r["DOLocationID"]} - {3}:
            groups[zone, int(r["RatecodeID"])].append(r)
    found = {(r.location_id, r.rate_code_id): tuple(map(str, tuple(r)[3:])) for r in patterns.airport_fares(trips_df(spark, rows), zones).collect()}
    rank = lambda own, tenths: sorted(own, key=lambda v: (v != v, v))[-(-len(own) * tenths // 10) - 1]
    want = {}
    for group, own in groups.items():
        columns = [[r[c] for r in own if r[c] is not None] for c in ("fare_amount", "trip_distance")]
        want[group] = tuple(map(str, [len(own), *[rank(column, t) for column in columns for t in (1, 5, 9)]]))
    assert found == want


def test_a_corrected_month_gives_the_reports_of_a_fresh_count(spark, tmp_path):
    pick = random.Random(7)
    zones = spark.createDataFrame([(i, "B", f"Z{i // 2}", "s") for i in range(1, 7)], "LocationID int, Borough string, Zone string, service_zone string")
    make = lambda month, n: [trip(source_month=month, PULocationID=pick.randint(1, 6), DOLocationID=pick.randint(1, 6), trip_distance=1 + pick.random(), tpep_pickup_datetime=START - pick.randint(0, 2000) * MINUTE) for _ in range(n)]
    january, faulty, february = make("2023-01", 60), make("2023-02", 40), make("2023-02", 50)
    counts = lambda frame, column: {tuple(r)[:3]: r[column] for r in frame.collect() if r[column]}
    store, fresh = (ReportStore(spark, str(tmp_path / name), zones) for name in ("stored", "fresh"))
    store.deliver(trips_df(spark, january + faulty))
    before = counts(store.reports(), "trip_count")
    fresh.deliver(trips_df(spark, january + february))
    for again in (False, True):
        refreshed = refresh_reports(store, trips_df(spark, february))
        now = counts(refreshed, "trip_count")
        assert now == counts(fresh.reports(), "trip_count")
        assert counts(refreshed, "previous_count") == (now if again else {k: v for k, v in before.items() if k in now})
    store.deliver(trips_df(spark, [trip(source_month="2023-02", passenger_count=0.0)]))
    alone = ReportStore(spark, str(tmp_path / "alone"), zones)
    alone.deliver(trips_df(spark, january))
    assert counts(store.reports(), "trip_count") == counts(alone.reports(), "trip_count")


def _counted(spark, rows, column):
    """Trips and how often their ``column`` has been computed, which is once for each time they are read."""
    seen = spark.sparkContext.accumulator(0)

    @F.udf("double")
    def count(value):
        seen.add(1)
        return value

    return trips_df(spark, rows).withColumn(column, count(column)), seen


def test_patterns_read_the_trips_once(spark):
    trips, seen = _counted(spark, [trip(PULocationID=1 + i % 2) for i in range(40)], "RatecodeID")
    assert patterns.frequent_patterns(trips).count() > 0
    assert seen.value == 40


def test_quotes_read_the_trips_once(spark):
    trips, seen = _counted(spark, [trip(source_month=f"2023-0{1 + i % 2}") for i in range(40)], "total_amount")
    assert forecast.quote_trips(trips).count() == 20
    assert seen.value == 40
