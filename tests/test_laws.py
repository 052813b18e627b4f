"""Jobs without a single fixed answer, checked against the laws they must obey on the real tables."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from meterline.operators import cleaning as ops
from meterline.operators import model as model_ops
from meterline.plans import cleaning, model, reports, warehouse
from meterline.plans.inputs import raw_trips
from tests.conftest import bag, tables

SMALL = "sf0.001"


def test_approximate_cleaning_differs_only_between_the_cutoffs(spark):
    folder = tables("sf0.01")
    raw = raw_trips(spark, folder)
    ruled = ops.rate_ruled_trips(raw)
    approx = {r.source_month: r for r in ops.distance_cutoffs(ruled, exact=False).collect()}
    exact = {r.source_month: r for r in ops.distance_cutoffs(ruled, exact=True).collect()}
    report = {r.source_month: r for r in cleaning.cleaning_report(spark, folder).collect()}
    for month, row in report.items():
        values = sorted(r.trip_distance for r in ruled.filter(F.col("source_month") == month).select("trip_distance").collect())
        n = len(values)
        cut = row.max_distance
        assert cut == approx[month].cutoff
        positions = [i + 1 for i, v in enumerate(values) if v == cut]
        assert min(abs(p / n - 0.997) for p in positions) <= 0.001 + 1 / n
        assert row.clean_rows == sum(1 for v in values if v < cut)
        assert row.removed_rows == row.raw_rows - row.clean_rows
        low, high = sorted([cut, exact[month].cutoff])
        exact_kept = sum(1 for v in values if v < exact[month].cutoff)
        between = sum(1 for v in values if low <= v < high)
        assert abs(row.clean_rows - exact_kept) == between


def test_rejections_sum_to_raw_rows(spark):
    folder = tables(SMALL)
    counts = {}
    for r in cleaning.rejection_reasons(spark, folder).collect():
        counts.setdefault(r.source_month, {})[r.reason] = r.trip_count
    raw = {r.source_month: r["count"] for r in raw_trips(spark, folder).groupBy("source_month").count().collect()}
    kept = {r.source_month: r["count"] for r in cleaning.trim_distance_outliers(spark, folder).groupBy("source_month").count().collect()}
    for month, reasons in counts.items():
        assert sum(reasons.values()) == raw[month]
        assert reasons.get("kept", 0) == kept.get(month, 0)


def test_star_schema_load_equals_fact_rows_with_dense_ids(spark):
    folder = tables(SMALL)
    loaded = warehouse.load_star_schema(spark, folder).collect()
    ids = sorted(r.trip_id for r in loaded)
    assert ids == list(range(1, len(ids) + 1))
    expected = warehouse.build_fact_trips(spark, folder).collect()
    assert bag([tuple(r)[1:] for r in loaded]) == bag(expected)
    assigned = sorted(r.trip_id for r in warehouse.assign_trip_ids(spark, folder).collect())
    assert assigned == ids
    assert warehouse.check_primary_keys(spark, folder).count() == 0
    assert warehouse.conform_fact_types(spark, folder).count() == 0


def test_restart_equals_an_uninterrupted_run(spark):
    folder = tables(SMALL)
    restarted = {r.source_month: (r.fact_rows, r.hour_rows) for r in warehouse.restart_month_load(spark, folder).collect()}
    clean = cleaning.exact_clean_trips(spark, folder)
    facts = {r.source_month: r["count"] for r in clean.groupBy("source_month").count().collect()}
    hours = warehouse.insert_new_hours(spark, folder).count()
    assert {m: v[0] for m, v in restarted.items()} == {m: facts.get(m, 0) for m in restarted}
    assert sum(v[1] for v in restarted.values()) == hours


def test_model_outputs_obey_their_definitions(spark):
    folder = tables(SMALL)
    coefficients = {r.term: r.coefficient for r in model.train_fare_model(spark, folder).collect()}
    scored = model.predict_fares(spark, folder).collect()
    weights = np.array([coefficients[t] for t in model_ops.TERMS[1:]])
    for r in scored[:50]:
        assert math.isclose(r.Predicted, coefficients["intercept"] + float(np.dot(weights, r.features)), rel_tol=1e-9, abs_tol=1e-9)
    gate = model.evaluate_fare_model(spark, folder).collect()[0]
    assert gate.passed == (gate.rmse < 10)
    split = model.split_train_test(spark, folder)
    n = split.count()
    assert gate.n_test == math.ceil(0.2 * n) and gate.n_train == n - gate.n_test
    by_code = model.fare_error_by_rate_code(spark, folder).collect()
    assert sum(r.n_test_rows for r in by_code) == gate.n_test
    combined = sum(r.n_test_rows * r.rmse**2 for r in by_code)
    assert math.isclose(combined, gate.n_test * gate.rmse**2, rel_tol=1e-6)
    sample = model.fare_prediction_sample(spark, folder).collect()
    assert len(sample) == min(5, gate.n_test)


def test_standardized_columns_use_training_statistics(spark):
    folder = tables(SMALL)
    rows = model.standardize_features(spark, folder).collect()
    train = np.array([r.trip_distance for r in rows if not r.is_test])
    mean, std = train.mean(), train.std()
    for r in rows[:20]:
        assert math.isclose(r.trip_distance_scaled, (r.trip_distance - mean) / std, rel_tol=1e-9, abs_tol=1e-12)


def test_dashboard_reports_come_from_one_run(spark):
    counts = {r.report: r.row_count for r in reports.dashboard_reports(spark, tables(SMALL)).collect()}
    assert counts["pickup_heatmap_matrix"] == 7
    assert counts["pickup_heatmap"] == reports.pickup_heatmap(spark, tables(SMALL)).count()
    assert counts["top_routes"] == 10 and counts["top_pickup_zones"] == 10
    assert counts["payment_detail"] > 0
