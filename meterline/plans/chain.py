"""The whole monthly chain: land, clean, load, report, retrain."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.operators import model as model_ops
from meterline.plans.cleaning import read_clean_trips, run_cleaning
from meterline.plans.model import train_from_clean
from meterline.plans.reports import refresh_dashboard
from meterline.plans.warehouse import Warehouse
from meterline.sources.constant import constant_frame
from meterline.sources.landing import land_trip_files
from meterline.sources.trips import read_raw_trips
from meterline.workspace import join_path


def run_landed_months(
    spark: SparkSession, manifest: DataFrame, zones: DataFrame, work_dir: str, service: str = "yellow"
) -> DataFrame:
    """Land the manifest's files, then clean, load, report and retrain on the landed trip files.

    Returns one row per step and measure (``step, measure, value``): files
    landed and failed, raw and clean rows, facts loaded, rows of each
    dashboard report (written under ``<work_dir>/reports``), and the fare
    model's test RMSE and gate.
    """
    landed = land_trip_files(manifest, join_path(work_dir, "landing"))
    ok = landed.filter(F.col("error").isNull())
    targets = sorted(
        {
            r.dest
            for r in ok.join(manifest.select("request_id", "service"), "request_id")
            .filter(F.col("service") == service)
            .select("dest")
            .collect()
        }
    )
    out: list[tuple[str, str, float]] = [
        ("land", "files_copied", float(ok.count())),
        ("land", "files_failed", float(landed.count() - ok.count())),
    ]
    if not targets:
        return constant_frame(spark, out, "step string, measure string, value double")

    raw = read_raw_trips(spark, targets)
    clean_dir = join_path(work_dir, "clean")
    report = run_cleaning(spark, raw, clean_dir, exact=False)
    totals = report.agg(F.sum("raw_rows"), F.sum("clean_rows")).collect()[0]
    out += [("clean", "raw_rows", float(totals[0] or 0)), ("clean", "clean_rows", float(totals[1] or 0))]

    clean = read_clean_trips(spark, clean_dir)
    wh = Warehouse(spark, join_path(work_dir, "star"))
    wh.load_months(clean, zones)
    out.append(("load", "fact_rows", float(wh.table("fact_trips").count())))

    for row in refresh_dashboard(wh, join_path(work_dir, "reports")).collect():
        out.append(("report", row.report, float(row.row_count)))

    run = train_from_clean(clean)
    gate = model_ops.rmse_report(run.scored(), run.n_train).collect()[0]
    out += [
        ("model", "n_train", float(gate.n_train)),
        ("model", "n_test", float(gate.n_test)),
        ("model", "rmse", round(float(gate.rmse), 4) if gate.rmse is not None else float("nan")),
        ("model", "passed", 1.0 if gate.passed else 0.0),
    ]
    return constant_frame(spark, out, "step string, measure string, value double")
