"""Column names, types and code tables of the trip data and the star schema."""

from __future__ import annotations

from pyspark.sql import types as T

# Raw trip columns in file order, with the type each is returned as.
RAW_COLUMNS: list[tuple[str, T.DataType]] = [
    ("VendorID", T.LongType()),
    ("tpep_pickup_datetime", T.TimestampNTZType()),
    ("tpep_dropoff_datetime", T.TimestampNTZType()),
    ("passenger_count", T.DoubleType()),
    ("trip_distance", T.DoubleType()),
    ("RatecodeID", T.DoubleType()),
    ("store_and_fwd_flag", T.StringType()),
    ("PULocationID", T.LongType()),
    ("DOLocationID", T.LongType()),
    ("payment_type", T.LongType()),
    ("fare_amount", T.DoubleType()),
    ("extra", T.DoubleType()),
    ("mta_tax", T.DoubleType()),
    ("tip_amount", T.DoubleType()),
    ("tolls_amount", T.DoubleType()),
    ("improvement_surcharge", T.DoubleType()),
    ("total_amount", T.DoubleType()),
    ("congestion_surcharge", T.DoubleType()),
    ("airport_fee", T.DoubleType()),
    ("source_month", T.StringType()),
]
RAW_NAMES = [name for name, _ in RAW_COLUMNS]

PICKUP = "tpep_pickup_datetime"
DROPOFF = "tpep_dropoff_datetime"

# Dollar columns, in the order the fact table stores them.
DOLLAR_COLUMNS = [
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

# Columns a trip file must carry, numeric or timestamp, before any row is used.
REQUIRED_TIME_COLUMNS = [PICKUP, DROPOFF]
REQUIRED_NUMERIC_COLUMNS = [
    "passenger_count",
    "trip_distance",
    "RatecodeID",
    "PULocationID",
    "DOLocationID",
    "payment_type",
    *DOLLAR_COLUMNS,
]

# Rate codes of the tariff, as loaded into dim_rate_code.
RATE_CODES: list[tuple[int, str]] = [
    (1, "Standard rate"),
    (2, "JFK"),
    (3, "Newark"),
    (4, "Nassau or Westchester"),
    (5, "Negotiated fare"),
    (6, "Group ride"),
    (99, "Unknown"),
]

# Payment type codes, as loaded into dim_payment_type.
PAYMENT_TYPES: list[tuple[int, str]] = [
    (1, "Credit card"),
    (2, "Cash"),
    (3, "No charge"),
    (4, "Dispute"),
    (5, "Unknown"),
    (6, "Voided trip"),
]

# English weekday names, Sunday first (index = Sunday-0 weekday number).
DAY_NAMES_SUNDAY_FIRST = ["Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday"]
# Weekday order of the heat-map matrix, Monday first.
DAY_NAMES_MONDAY_FIRST = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]

DIM_DATETIME_SCHEMA = T.StructType(
    [
        T.StructField("datetime_id", T.StringType()),
        T.StructField("timestamp_value", T.TimestampNTZType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("day", T.IntegerType()),
        T.StructField("hour", T.IntegerType()),
        T.StructField("weekday", T.IntegerType()),
        T.StructField("is_weekend", T.BooleanType()),
    ]
)

DIM_LOCATION_SCHEMA = T.StructType(
    [
        T.StructField("location_id", T.IntegerType()),
        T.StructField("borough", T.StringType()),
        T.StructField("zone", T.StringType()),
        T.StructField("service_zone", T.StringType()),
    ]
)

DIM_RATE_CODE_SCHEMA = T.StructType(
    [T.StructField("rate_code_id", T.IntegerType()), T.StructField("description", T.StringType())]
)
DIM_PAYMENT_TYPE_SCHEMA = T.StructType(
    [T.StructField("payment_type_id", T.IntegerType()), T.StructField("description", T.StringType())]
)

# Fact columns without the surrogate key: source column, fact column, fact type.
FACT_MAPPING: list[tuple[str | None, str, T.DataType]] = [
    ("VendorID", "vendor_id", T.IntegerType()),
    (PICKUP, "pickup_datetime_id", T.StringType()),
    (DROPOFF, "dropoff_datetime_id", T.StringType()),
    ("PULocationID", "pickup_location_id", T.IntegerType()),
    ("DOLocationID", "dropoff_location_id", T.IntegerType()),
    ("RatecodeID", "rate_code_id", T.IntegerType()),
    ("payment_type", "payment_type_id", T.IntegerType()),
    ("passenger_count", "passenger_count", T.IntegerType()),
    ("trip_distance", "trip_distance", T.DoubleType()),
    *[(c, c, T.DoubleType()) for c in DOLLAR_COLUMNS],
]
FACT_COLUMNS = [fact for _, fact, _ in FACT_MAPPING]

FACT_TRIPS_SCHEMA = T.StructType(
    [T.StructField("trip_id", T.LongType())]
    + [T.StructField(fact, t) for _, fact, t in FACT_MAPPING]
)

# Primary key of each warehouse table.
PRIMARY_KEYS = {
    "dim_datetime": "datetime_id",
    "dim_location": "location_id",
    "dim_rate_code": "rate_code_id",
    "dim_payment_type": "payment_type_id",
    "fact_trips": "trip_id",
}

INT32_MIN = -(2**31)
INT32_MAX = 2**31 - 1
