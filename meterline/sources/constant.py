"""Small constant tables as local relations.

``spark.createDataFrame`` over a Python list becomes a Python RDD, and a
range-based literal table is still a distributed scan: either way every use
launches Spark jobs (and Python workers) for a handful of rows.  A ``VALUES``
list becomes a local relation instead: Catalyst folds it, the driver
answers it without a job, and a broadcast of it costs nothing.  Code tables,
per-month cutoffs and other tables of a few rows are built this way.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def _quote(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def sql_literal(value, dtype: T.DataType) -> str:
    """A SQL literal of ``value`` with type ``dtype``."""
    name = dtype.simpleString()
    if value is None:
        return f"CAST(NULL AS {name})"
    if isinstance(dtype, T.StringType):
        return _quote(str(value))
    if isinstance(dtype, T.BooleanType):
        return "TRUE" if value else "FALSE"
    if isinstance(dtype, (T.FloatType, T.DoubleType)):
        v = float(value)
        text = "NaN" if math.isnan(v) else ("Infinity" if v > 0 else "-Infinity") if math.isinf(v) else repr(v)
        return f"CAST('{text}' AS {name})"
    if isinstance(dtype, T.TimestampNTZType):
        return f"TIMESTAMP_NTZ '{value.isoformat(sep=' ')}'"
    if isinstance(dtype, T.TimestampType):
        return f"TIMESTAMP '{value.isoformat(sep=' ')}'"
    if isinstance(dtype, T.DateType):
        return f"DATE '{value.isoformat()}'"
    if isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        return f"CAST({int(value)} AS {name})"
    return f"CAST({_quote(str(value))} AS {name})"


def constant_frame(spark: SparkSession, rows: Sequence[Sequence], schema: T.StructType | str) -> DataFrame:
    """A local-relation DataFrame holding ``rows`` (tuples in schema order) with ``schema``."""
    if isinstance(schema, str):
        schema = T._parse_datatype_string(schema)
    fields = schema.fields
    names = ", ".join(f"`{f.name}`" for f in fields)
    if not rows:
        nulls = ", ".join(f"{sql_literal(None, f.dataType)}" for f in fields)
        return spark.sql(f"SELECT * FROM VALUES ({nulls}) AS t({names}) WHERE FALSE")
    body = ", ".join(
        "(" + ", ".join(sql_literal(v, f.dataType) for v, f in zip(row, fields)) + ")" for row in rows
    )
    out = spark.sql(f"SELECT * FROM VALUES {body} AS t({names})")
    return out.select(*[out[f"`{f.name}`"].cast(f.dataType).alias(f.name) for f in fields])


__all__ = ["constant_frame", "sql_literal"]

