"""Warehouse integrity checks, run before anything is written.

Parquet tables enforce no keys or declared types, so each constraint of the
star schema is a report: an empty result means the load may proceed.  All
three checks aggregate map-side first, so their cost is one scan and a small
shuffle: one row per distinct dimension key or problem, and one bit per trip id.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterline.schemas import INT32_MAX, INT32_MIN
from meterline.sources.constant import constant_frame

_KEY_REPORT = "table_name string, key_value string, violation string, row_count bigint"


def numbers_are_unique(rows: DataFrame, key: str) -> bool:
    """Whether a column of whole numbers holds neither nulls nor repeated values.

    Every value sets its bit in the bitmap of its range, so a range with more rows than
    bits holds a repeated value.  Numbers given out densely cost one bit each in the
    shuffle, instead of a row each.
    """
    ranges = rows.groupBy(F.bitmap_bucket_number(key).alias("_range")).agg(
        F.count("*").alias("_rows"), F.bitmap_count(F.bitmap_construct_agg(F.bitmap_bit_position(key))).alias("_values")
    )
    return ranges.filter("_range IS NULL OR _rows > _values").isEmpty()


def check_primary_keys(tables: Mapping[str, tuple[DataFrame, str]]) -> DataFrame:
    """``table_name, key_value, violation, row_count`` for null or repeated keys.

    ``tables`` maps a table name to ``(rows, key column)``.  64-bit keys are taken to be
    dense numbers: they are first checked by bitmaps, and counted one by one only if
    that finds a violation.
    """
    spark = next(iter(tables.values()))[0].sparkSession
    parts = [constant_frame(spark, [], _KEY_REPORT)]
    for name, (df, key) in tables.items():
        if isinstance(df.schema[key].dataType, T.LongType) and numbers_are_unique(df, key):
            continue
        counted = df.groupBy(F.col(key).alias("_key")).agg(F.count("*").alias("row_count"))
        parts.append(
            counted.filter(F.col("_key").isNull() | (F.col("row_count") > 1)).select(
                F.lit(name).alias("table_name"),
                F.col("_key").cast("string").alias("key_value"),
                F.when(F.col("_key").isNull(), F.lit("null")).otherwise(F.lit("duplicate")).alias("violation"),
                F.col("row_count").cast("long"),
            )
        )
    return _union(parts)


# Fact reference columns and the dimension (table, key) each must resolve to.
FOREIGN_KEYS = [
    ("pickup_datetime_id", "dim_datetime", "datetime_id"),
    ("dropoff_datetime_id", "dim_datetime", "datetime_id"),
    ("pickup_location_id", "dim_location", "location_id"),
    ("dropoff_location_id", "dim_location", "location_id"),
    ("rate_code_id", "dim_rate_code", "rate_code_id"),
    ("payment_type_id", "dim_payment_type", "payment_type_id"),
]


def check_foreign_keys(fact: DataFrame, dims: Mapping[str, DataFrame]) -> DataFrame:
    """``column_name, key_value, trip_count`` for non-null references no dimension row matches.

    Each fact looks up its keys in the dimensions, which Spark broadcasts as far as their
    measured size allows; only references without a match become rows.
    """
    marked, missing, wrong = fact.select(*[c for c, _, _ in FOREIGN_KEYS]), [], F.lit(False)
    for number, (column, table, key) in enumerate(FOREIGN_KEYS):
        found = dims[table].select(F.col(key).cast(fact.schema[column].dataType).alias(f"_found{number}")).distinct()
        marked = marked.join(found, F.col(column) == F.col(f"_found{number}"), "left")
        orphan = F.col(column).isNotNull() & F.col(f"_found{number}").isNull()
        wrong = wrong | orphan
        missing.append(F.when(orphan, F.struct(F.lit(column).alias("column_name"), F.col(column).cast("string").alias("key_value"))))
    # Only facts with such a reference are taken apart.
    orphans = marked.filter(wrong).select(F.explode(F.array_compact(F.array(*missing))).alias("_r"))
    return orphans.groupBy("_r.column_name", "_r.key_value").agg(F.count("*").alias("trip_count"))


def integer_problems(value: Column | str) -> list[tuple[str, Column]]:
    """Conditions under which ``value`` cannot be stored as a 32-bit integer.

    ``not_a_number`` (NaN or infinite), ``out_of_range`` after rounding half
    to even, ``fraction`` when not whole.  Null is never a problem.
    """
    v = (F.col(value) if isinstance(value, str) else value).cast("double")
    not_finite = F.isnan(v) | (v == F.lit(float("inf"))) | (v == F.lit(float("-inf")))
    rounded = F.rint(v)
    return [
        ("not_a_number", not_finite),
        ("out_of_range", ~not_finite & ((rounded < F.lit(INT32_MIN)) | (rounded > F.lit(INT32_MAX)))),
        ("fraction", ~not_finite & (v != rounded)),
    ]


def problem_conditions(integer_columns: Mapping[str, str], text_limits: Mapping[str, int]) -> list[tuple[str, str, Column]]:
    """Column, problem and condition of everything that can be wrong with a row.

    ``integer_columns`` maps a target column to the source column holding its
    value before conversion; ``text_limits`` maps a text column to its
    maximum length in characters.
    """
    found = [(target, problem, cond) for target, source in integer_columns.items() for problem, cond in integer_problems(source)]
    return found + [(column, "too_long", F.length(F.col(column)) > F.lit(limit)) for column, limit in text_limits.items()]


def problem_flag(integer_columns: Mapping[str, str], text_limits: Mapping[str, int]) -> Column:
    """True when a row has any value the declared types cannot hold (a plain, code-generated predicate)."""
    flag = F.lit(False)
    for _, _, cond in problem_conditions(integer_columns, text_limits):
        flag = flag | F.coalesce(cond, F.lit(False))
    return flag


def count_problems(rows: DataFrame, table_name: str, integer_columns: Mapping[str, str], text_limits: Mapping[str, int]) -> DataFrame:
    """``table_name, column_name, problem, row_count`` of the problems that occur; one aggregate counts them all."""
    counts = [
        F.struct(F.lit(column).alias("column_name"), F.lit(problem).alias("problem"), F.count_if(cond).alias("row_count"))
        for column, problem, cond in problem_conditions(integer_columns, text_limits)
    ]
    found = rows.agg(F.array(*counts).alias("_counts")).select(F.lit(table_name).alias("table_name"), F.inline("_counts"))
    return found.filter("row_count > 0")


# Integer fact columns and the clean-trip column each is converted from.
FACT_INTEGER_SOURCES = {
    "vendor_id": "VendorID",
    "pickup_location_id": "PULocationID",
    "dropoff_location_id": "DOLocationID",
    "rate_code_id": "RatecodeID",
    "payment_type_id": "payment_type",
    "passenger_count": "passenger_count",
}
FACT_TEXT_LIMITS = {"pickup_datetime_id": 20, "dropoff_datetime_id": 20}
LOCATION_INTEGER_SOURCES = {"location_id": "LocationID"}
LOCATION_TEXT_LIMITS = {"borough": 50, "zone": 100, "service_zone": 50}


def conform_fact_types(clean_with_keys: DataFrame, zones: DataFrame) -> DataFrame:
    """Values that the declared warehouse types cannot hold, per table, column and problem.

    ``clean_with_keys`` is clean trips with the two hour-key columns added;
    ``zones`` is the zone lookup with its original column names.
    """
    fact_part = count_problems(clean_with_keys, "fact_trips", FACT_INTEGER_SOURCES, FACT_TEXT_LIMITS)
    return fact_part.unionByName(zone_problems(zones))


def zone_problems(zones: DataFrame) -> DataFrame:
    """Values of the zone lookup that ``dim_location`` cannot hold, per column and problem."""
    zone_view = zones.select(
        "LocationID",
        F.col("Borough").alias("borough"),
        F.col("Zone").alias("zone"),
        F.col("service_zone"),
    )
    return count_problems(zone_view, "dim_location", LOCATION_INTEGER_SOURCES, LOCATION_TEXT_LIMITS)


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


__all__ = [
    "FACT_INTEGER_SOURCES",
    "FACT_TEXT_LIMITS",
    "FOREIGN_KEYS",
    "check_foreign_keys",
    "check_primary_keys",
    "conform_fact_types",
    "count_problems",
    "integer_problems",
    "numbers_are_unique",
    "problem_conditions",
    "problem_flag",
]
