"""Input tables of the jobs, read from one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterline.sources.trips import read_raw_trips
from meterline.sources.zones import read_zone_lookup
from meterline.workspace import join_path


def raw_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw trips, schema-checked, from ``<tables_dir>/yellow_trips.parquet``."""
    return read_raw_trips(spark, join_path(tables_dir, "yellow_trips.parquet"))


def zone_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The zone lookup from ``<tables_dir>/taxi_zones.parquet``."""
    return read_zone_lookup(spark, join_path(tables_dir, "taxi_zones.parquet"))


def landing_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Download requests from ``<tables_dir>/landing_manifest.parquet``."""
    return spark.read.parquet(join_path(tables_dir, "landing_manifest.parquet"))
