"""Readers and writers: raw trip files, the zone lookup, landing, Parquet and JDBC."""

from meterline.sources.trips import RawSchemaError, conform_raw_trips, read_raw_trips
from meterline.sources.zones import read_zone_lookup

__all__ = ["RawSchemaError", "conform_raw_trips", "read_raw_trips", "read_zone_lookup"]
