"""The taxi zone lookup, from Parquet or from the quoted CSV it is published as."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

ZONE_LOOKUP_SCHEMA = T.StructType(
    [
        T.StructField("LocationID", T.IntegerType()),
        T.StructField("Borough", T.StringType()),
        T.StructField("Zone", T.StringType()),
        T.StructField("service_zone", T.StringType()),
    ]
)


def read_zone_lookup(spark: SparkSession, path: str) -> DataFrame:
    """Read the zone lookup; text is kept exactly ('N/A' and 'Unknown' stay text).

    A ``.csv`` path is read with a header line skipped, columns bound by
    position and no null marker, failing on a malformed line.
    """
    if path.lower().endswith(".csv"):
        return (
            spark.read.schema(ZONE_LOOKUP_SCHEMA)
            .option("header", True)
            .option("mode", "FAILFAST")
            .option("quote", '"')
            .option("escape", '"')
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .csv(path)
        )
    df = spark.read.parquet(path)
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in ZONE_LOOKUP_SCHEMA.fields])
