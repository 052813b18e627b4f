"""Data-quality profiles of the raw trips: repeats, late rows, nulls, rejections."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterline.workspace import new_work_dir
from meterline.functions.time import year_month
from meterline.operators.cleaning import REASON_KEPT
from meterline.schemas import PICKUP, RAW_NAMES


def _row_hash(df: DataFrame) -> F.Column:
    """A hash of all raw columns that is equal for rows Spark groups together."""
    return _row_hash_of(df, RAW_NAMES)


def _row_hash_of(df: DataFrame, names: list[str]) -> F.Column:
    """A hash of ``names`` that is equal for rows Spark groups together.

    Grouping treats -0.0 as 0.0 and every NaN as one value; the hash is
    taken over values normalised the same way.
    """
    parts = []
    for name in names:
        c = F.col(name)
        if dict(df.dtypes)[name] in ("double", "float"):
            c = F.when(F.isnan(c), F.lit(float("nan"))).when(c == 0, F.lit(0.0)).otherwise(c)
        parts.append(c)
    return F.xxhash64(*parts)


def _stored(df: DataFrame, name: str) -> DataFrame:
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def duplicate_trips(raw: DataFrame) -> DataFrame:
    """Distinct raw rows that occur more than once, with ``copies``.

    All twenty columns form the key; Spark groups null with null and NaN
    with NaN.  Grouping whole rows would shuffle every row in full, so the
    work is split in two: first only a 64-bit row hash is shuffled and
    counted; then just the rows whose hash occurs twice or more are grouped
    by their full values (a repeated hash may be a collision, which the
    second grouping resolves exactly).  The repeated hashes are stored, so
    Spark knows their size when it chooses how to join them.  A row repeated a third of all times collapses in the map-side
    partial aggregates of both phases.
    """
    hashed = raw.withColumn("_h", _row_hash(raw))
    repeated = _stored(
        hashed.select("_h").groupBy("_h").agg(F.count("*").alias("_n")).filter(F.col("_n") > 1).select("_h"), "repeated-hashes"
    )
    rows = hashed.join(repeated, "_h", "left_semi").drop("_h")
    return rows.groupBy(*RAW_NAMES).agg(F.count("*").alias("copies")).filter(F.col("copies") > 1)


def late_trips(raw: DataFrame) -> DataFrame:
    """Rows whose wall-clock pickup month differs from their file's month (null pickup included)."""
    pickup_month = year_month(PICKUP)
    return (
        raw.select("source_month", pickup_month.alias("pickup_month"))
        .filter(F.col("pickup_month").isNull() | (F.col("pickup_month") != F.col("source_month")))
        .groupBy("source_month", "pickup_month")
        .agg(F.count("*").alias("trip_count"))
    )


def column_null_profile(raw: DataFrame) -> DataFrame:
    """Per source month and raw column: null count and row count.

    One aggregate pass computes all nineteen counts per month; ``stack``
    then turns the wide row into one row per column.
    """
    columns = [c for c in RAW_NAMES if c != "source_month"]
    wide = raw.groupBy("source_month").agg(
        F.count("*").alias("row_count"),
        *[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(columns)],
    )
    pairs = ", ".join(f"'{c}', _n{i}" for i, c in enumerate(columns))
    return wide.selectExpr(
        "source_month", f"stack({len(columns)}, {pairs}) AS (column_name, null_count)", "row_count"
    ).select("source_month", "column_name", F.col("null_count").cast("long"), F.col("row_count").cast("long"))


def rejection_counts(classified: DataFrame) -> DataFrame:
    """Row counts per source month and cleaning reason."""
    return classified.groupBy("source_month", "reason").agg(F.count("*").alias("trip_count"))


def quarantine(classified: DataFrame) -> DataFrame:
    """Raw rows that cleaning drops, with ``reject_reason``."""
    return classified.filter(F.col("reason") != REASON_KEPT).select(
        *RAW_NAMES, F.col("reason").alias("reject_reason")
    )




# Charged components whose sum makes up ``total_amount`` (a null component is left out).
CHARGED_COMPONENTS = [
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "congestion_surcharge",
    "airport_fee",
]


def fare_component_mismatch(raw: DataFrame, tolerance: float = 0.005) -> DataFrame:
    """Per source month and payment type: rows, and rows whose total is not the sum of its components.

    Amounts are cent values stored as doubles, so a difference above half a
    cent is a real mismatch.  A NaN amount counts as a mismatch; a null
    total is not checked.  One map-side aggregate, no shuffle of trip rows.
    """
    parts = sum((F.coalesce(F.col(c), F.lit(0.0)) for c in CHARGED_COMPONENTS[1:]), F.coalesce(F.col(CHARGED_COMPONENTS[0]), F.lit(0.0)))
    gap = F.abs(F.col("total_amount") - parts)
    return raw.groupBy("source_month", "payment_type").agg(
        F.count("*").alias("trip_count"),
        F.count_if(F.col("total_amount").isNotNull() & (gap > F.lit(tolerance))).alias("mismatched_rows"),
    )


# Trip identity used to pair a refund with its original: file month, times, zones and distance.
MIRROR_IDENTITY = [
    "source_month",
    "tpep_pickup_datetime",
    "tpep_dropoff_datetime",
    "PULocationID",
    "DOLocationID",
    "trip_distance",
]
# Dollar columns a refund negates.
MIRRORED_AMOUNTS = [
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "total_amount",
    "congestion_surcharge",
    "airport_fee",
]


def refund_mirror_summary(raw: DataFrame) -> DataFrame:
    """Per source month: refund or dispute rows and how many mirror an original trip of the same file.

    A mirror has a negative total and payment type 3 or 4; its original has
    a positive total, the same month, times, zones and distance, and every
    dollar column equal to the mirror's negated.  Matches are counted per
    identical key as ``least(mirrors, originals)``, never by emitting pairs.
    As for repeated rows, only a hash of the key is shuffled for all rows;
    keys holding a mirror are then grouped exactly.
    """
    is_mirror = (F.col("total_amount") < 0) & F.col("payment_type").isin(3, 4)
    is_original = F.col("total_amount") > 0
    sign = F.when(is_mirror, F.lit(-1.0)).otherwise(F.lit(1.0))
    # Adding 0.0 turns a negated zero into 0.0, so signed zeros compare equal.
    key_cols = [F.col(c) for c in MIRROR_IDENTITY] + [
        (F.col(c) * sign + F.lit(0.0)).alias(f"_k_{c}") for c in MIRRORED_AMOUNTS
    ]
    keyed = (
        raw.filter(is_mirror | is_original)
        .select(*key_cols, is_mirror.alias("_mirror"))
    )
    names = [*MIRROR_IDENTITY, *[f"_k_{c}" for c in MIRRORED_AMOUNTS]]
    hashed = keyed.withColumn("_h", _row_hash_of(keyed, names))
    with_mirror = _stored(
        hashed.groupBy("_h").agg(F.count_if("_mirror").alias("_m")).filter(F.col("_m") > 0).select("_h"), "mirror-hashes"
    )
    rows = hashed.join(with_mirror, "_h", "left_semi")
    per_key = rows.groupBy(*names).agg(
        F.count_if("_mirror").alias("_m"), F.count_if(~F.col("_mirror")).alias("_o")
    ).filter(F.col("_m") > 0)
    return per_key.groupBy("source_month").agg(
        F.sum("_m").cast("long").alias("mirror_rows"),
        F.sum(F.least("_m", "_o")).cast("long").alias("matched_rows"),
    ).withColumn("unmatched_rows", F.col("mirror_rows") - F.col("matched_rows"))


__all__ = ["column_null_profile", "duplicate_trips", "fare_component_mismatch", "refund_mirror_summary", "late_trips", "quarantine", "rejection_counts"]
