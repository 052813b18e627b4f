"""Export of the Parquet warehouse into an external relational database.

Dimensions go first (only keys the database lacks), hours before facts,
then facts whose ``trip_id`` the database lacks, so rerunning the export
writes nothing twice.  The existing keys are read back in parallel ranges.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.plans.warehouse import Warehouse
from meterline.sources.jdbc import read_jdbc, write_jdbc

EXPORT_ORDER = [
    ("dim_rate_code", "rate_code_id"),
    ("dim_payment_type", "payment_type_id"),
    ("dim_location", "location_id"),
    ("dim_datetime", "datetime_id"),
    ("fact_trips", "trip_id"),
]


def _existing_keys(wh: Warehouse, url: str, table: str, key: str, properties, partitions: int) -> DataFrame:
    if key == "trip_id":
        bounds = wh.table("fact_trips").agg(F.min("trip_id"), F.max("trip_id")).collect()[0]
        low, high = (bounds[0] or 0), (bounds[1] or 0)
        return read_jdbc(wh.spark, url, f"SELECT trip_id FROM {table}", properties, "trip_id", low, high + 1, partitions)
    return read_jdbc(wh.spark, url, f"SELECT {key} FROM {table}", properties)


def export_star_jdbc(
    wh: Warehouse, url: str, properties: Mapping[str, str], partitions: int = 8
) -> DataFrame:
    """Append absent rows of every warehouse table; returns the database's row counts."""
    for table, key in EXPORT_ORDER:
        existing = _existing_keys(wh, url, table, key, properties, partitions)
        new = wh.table(table).join(existing, key, "left_anti")
        write_jdbc(new, url, table, properties, partitions=partitions if table == "fact_trips" else 1)
    counts = [
        read_jdbc(wh.spark, url, f"SELECT count(*) AS row_count FROM {table}", properties).select(
            F.lit(table).alias("table_name"), F.col("row_count").cast("long")
        )
        for table, _ in EXPORT_ORDER
    ]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def read_warehouse_query(
    spark: SparkSession,
    url: str,
    query: str,
    properties: Mapping[str, str],
    partition_column: str,
    low: int,
    high: int,
    partitions: int = 8,
) -> DataFrame:
    """A report query's result read from the database in ``partitions`` parallel ranges."""
    return read_jdbc(spark, url, query, properties, partition_column, low, high, partitions)
