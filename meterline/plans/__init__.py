"""Whole jobs over a folder of input tables.

Each public function takes a :class:`~pyspark.sql.SparkSession` and the path
of a folder holding ``yellow_trips.parquet``, ``taxi_zones.parquet`` and
``landing_manifest.parquet`` (or any folder laid out the same way), and
returns the job's result as a DataFrame.
"""
