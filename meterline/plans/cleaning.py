"""Cleaning jobs: each returns one step of the cleaning chain over the raw trips."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.operators import cleaning as ops
from meterline.plans.inputs import raw_trips


def read_raw_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All raw rows with the checked, canonical schema."""
    return raw_trips(spark, tables_dir)


def filter_valid_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows passing the validity rules."""
    return ops.filter_valid_trips(raw_trips(spark, tables_dir))


def price_per_mile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw row plus ``price_per_mile``."""
    return ops.with_price_per_mile(raw_trips(spark, tables_dir))


def filter_rate_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid trips whose price fits their rate code."""
    return ops.rate_ruled_trips(raw_trips(spark, tables_dir))


def distance_cutoff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate 0.997 distance quantile per source month of the rate-ruled trips."""
    return ops.distance_cutoffs(ops.rate_ruled_trips(raw_trips(spark, tables_dir)), exact=False)


def distance_cutoff_exact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact 0.997 distance quantile per source month of the rate-ruled trips."""
    return ops.distance_cutoffs(ops.rate_ruled_trips(raw_trips(spark, tables_dir)), exact=True)


def exact_clean_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean trips with the exact per-month cutoff; every report is defined on these."""
    clean, _ = ops.clean_trips(raw_trips(spark, tables_dir), exact=True)
    return clean


def trim_distance_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rate-ruled trips strictly below their month's exact cutoff: the clean trips."""
    return exact_clean_trips(spark, tables_dir)


def rejection_reasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per source month, raw rows by the cleaning stage that drops them, and rows kept."""
    from meterline.operators.profiling import rejection_counts

    raw = raw_trips(spark, tables_dir)
    cutoffs = ops.distance_cutoffs(ops.rate_ruled_trips(raw), exact=True)
    return rejection_counts(ops.classify_rows(raw, cutoffs))


# ------------------------------------------------------------ stored job ---
CLASSIFIED_FOLDER = "classified_trips"


def run_cleaning(spark: SparkSession, raw: DataFrame, out_dir: str, exact: bool = False) -> DataFrame:
    """Clean every source month of ``raw`` and store the outcome under ``out_dir``.

    One pass over the raw rows writes each row with its ``reason`` ('kept'
    for clean trips, else the stage that dropped it) into a table
    partitioned by ``source_month``: the clean trips and the quarantine sit
    side by side, and a rerun replaces only the months it holds.  The
    per-month cutoffs are computed first (one row per month) and written
    beside them.  Returns the cleaning report.
    """
    from meterline.sources.constant import constant_frame
    from meterline.sources.parquet import write_replacing_partitions
    from meterline.workspace import join_path

    ruled = ops.rate_ruled_trips(raw)
    cutoffs = ops.distance_cutoffs(ruled, exact=exact)
    # One row per month: small, bounded by the calendar; fixed as literal rows.
    schema, found = cutoffs.schema, cutoffs.collect()
    cutoffs = constant_frame(spark, [tuple(r) for r in found], schema)
    classified = ops.classify_rows(raw, cutoffs).withColumnRenamed("_ppm", "price_per_mile")
    write_replacing_partitions(classified, join_path(out_dir, CLASSIFIED_FOLDER), ["source_month"])
    # A month without rate-ruled trips gets a null cutoff, which replaces that of an earlier delivery.
    known = {r["source_month"] for r in found}
    without = [tuple({"source_month": r[0], "n_rows": 0}.get(c) for c in schema.names) for r in other_months(raw, known).collect()]
    stored = constant_frame(spark, [tuple(r) for r in found] + without, schema)
    write_replacing_partitions(stored, join_path(out_dir, "cutoffs"), ["source_month"])
    return cleaning_report_from(spark, out_dir)


def other_months(raw: DataFrame, known: set[str | None]) -> DataFrame:
    """The source months of ``raw`` that are not ``known``.

    The known ones are filtered out at the scan, which then skips files, or parts of them, that hold one known month alone.
    """
    month = F.col("source_month")
    other = ~month.isin([m for m in known if m is not None])
    return raw.filter(month.isNotNull() & other if None in known else month.isNull() | other).select(month).distinct()


def read_classified(spark: SparkSession, out_dir: str) -> DataFrame:
    """The stored classified rows, read with their declared schema."""
    from pyspark.sql import types as T

    from meterline.schemas import RAW_COLUMNS, RAW_NAMES
    from meterline.workspace import join_path

    schema = T.StructType(
        [T.StructField(n, t) for n, t in RAW_COLUMNS]
        + [T.StructField("price_per_mile", T.DoubleType()), T.StructField("reason", T.StringType())]
    )
    df = spark.read.schema(schema).parquet(join_path(out_dir, CLASSIFIED_FOLDER))
    return df.select(*RAW_NAMES, "price_per_mile", "reason")


def read_clean_trips(spark: SparkSession, out_dir: str) -> DataFrame:
    """Stored clean trips: raw columns plus ``price_per_mile``."""
    from meterline.schemas import RAW_NAMES

    return read_classified(spark, out_dir).filter(F.col("reason") == ops.REASON_KEPT).select(
        *RAW_NAMES, "price_per_mile"
    )


def read_quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    """Stored rejected rows: raw columns plus ``reject_reason``."""
    from meterline.operators.profiling import quarantine

    return quarantine(read_classified(spark, out_dir))


def cleaning_report_from(spark: SparkSession, out_dir: str) -> DataFrame:
    """Per source month: raw, clean and removed row counts and the cutoff used."""
    from meterline.workspace import join_path

    counts = read_classified(spark, out_dir).groupBy("source_month").agg(
        F.count("*").alias("raw_rows"), F.count_if(F.col("reason") == ops.REASON_KEPT).alias("clean_rows")
    )
    cut = spark.read.schema("n_rows bigint, cutoff double, source_month string").parquet(
        join_path(out_dir, "cutoffs")
    ).select(
        "source_month", F.col("cutoff").alias("max_distance")
    )
    return counts.join(F.broadcast(cut), "source_month", "left").select(
        "source_month",
        "raw_rows",
        "clean_rows",
        (F.col("raw_rows") - F.col("clean_rows")).alias("removed_rows"),
        "max_distance",
    )


def clean_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean each month with its approximate cutoff, store the result, return the clean trips."""
    from meterline.workspace import new_work_dir

    out = new_work_dir(spark, "clean")
    run_cleaning(spark, raw_trips(spark, tables_dir), out, exact=False)
    return read_clean_trips(spark, out)


def cleaning_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the approximate cleaning and report per-month counts and cutoffs."""
    from meterline.workspace import new_work_dir

    out = new_work_dir(spark, "clean")
    return run_cleaning(spark, raw_trips(spark, tables_dir), out, exact=False)


def quarantine_rejected_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the exact cleaning and return the stored quarantine of dropped rows."""
    from meterline.workspace import new_work_dir

    out = new_work_dir(spark, "clean")
    run_cleaning(spark, raw_trips(spark, tables_dir), out, exact=True)
    return read_quarantine(spark, out)
