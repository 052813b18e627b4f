"""Builders of small trip tables for unit tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from meterline.schemas import RAW_COLUMNS
from pyspark.sql import types as T

RAW_SCHEMA = T.StructType([T.StructField(n, t) for n, t in RAW_COLUMNS])
START = dt.datetime(2023, 1, 10, 12, 0, 0)


def trip(**values) -> dict:
    row = {
        "VendorID": 1,
        "tpep_pickup_datetime": START,
        "tpep_dropoff_datetime": START + dt.timedelta(minutes=10),
        "passenger_count": 1.0,
        "trip_distance": 2.0,
        "RatecodeID": 1.0,
        "store_and_fwd_flag": "N",
        "PULocationID": 161,
        "DOLocationID": 236,
        "payment_type": 1,
        "fare_amount": 10.0,
        "extra": 0.0,
        "mta_tax": 0.5,
        "tip_amount": 2.0,
        "tolls_amount": 0.0,
        "improvement_surcharge": 1.0,
        "total_amount": 15.0,
        "congestion_surcharge": 2.5,
        "airport_fee": 0.0,
        "source_month": "2023-01",
    }
    row.update(values)
    return row


def trips_df(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame([tuple(r[n] for n, _ in RAW_COLUMNS) for r in rows], RAW_SCHEMA)
