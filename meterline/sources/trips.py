"""Reading landed monthly trip files with a schema check.

The check looks only at the file footers, of every delivered file, so one that
lacks a required column, or carries it with a non-numeric type, fails the job
before any row is read or anything is written.  Files may differ in the numeric
types of their columns: those that agree are read together and converted.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterline.schemas import (
    RAW_COLUMNS,
    RAW_NAMES,
    REQUIRED_NUMERIC_COLUMNS,
    REQUIRED_TIME_COLUMNS,
)


class RawSchemaError(ValueError):
    """A trip file lacks a required column or carries it with an unusable type."""


_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)
_TIME = (T.TimestampType, T.TimestampNTZType)


def check_raw_schema(schema: T.StructType) -> None:
    """Raise :class:`RawSchemaError` unless every required column is present and usable."""
    fields = {f.name: f.dataType for f in schema.fields}
    problems = []
    for name in REQUIRED_TIME_COLUMNS:
        if name not in fields:
            problems.append(f"missing column {name}")
        elif not isinstance(fields[name], _TIME):
            problems.append(f"{name} has type {fields[name].simpleString()}, expected a timestamp")
    for name in REQUIRED_NUMERIC_COLUMNS:
        if name not in fields:
            problems.append(f"missing column {name}")
        elif not isinstance(fields[name], _NUMERIC):
            problems.append(f"{name} has type {fields[name].simpleString()}, expected a number")
    if problems:
        raise RawSchemaError("trip file schema mismatch: " + "; ".join(problems))


def _delivered_name() -> Column:
    """The name a row's file was delivered under: its own, or for part files that of the folder they form."""
    path = F.input_file_name()
    own, folder = F.substring_index(path, "/", -1), F.substring_index(F.substring_index(path, "/", -2), "/", 1)
    return F.when(own.startswith("part-"), folder).otherwise(own)


def conform_raw_trips(df: DataFrame, source_month: str | None = None) -> DataFrame:
    """Check the schema of ``df`` and return it with the raw columns in their canonical types.

    Codes, counts and amounts of any integer or floating type are converted
    to the listed type; either timestamp type becomes ``TIMESTAMP_NTZ``.
    Optional listed columns that are absent are added as typed nulls, except
    ``source_month``, which is taken from ``source_month`` or from a
    ``YYYY-MM`` in the file name.  Columns beyond the listed ones pass through.
    """
    check_raw_schema(df.schema)
    present = set(df.columns)
    out = []
    for name, dtype in RAW_COLUMNS:
        if name in present:
            out.append(F.col(name).cast(dtype).alias(name))
        elif name == "source_month":
            if source_month is not None:
                out.append(F.lit(source_month).alias(name))
            else:
                # Found anew for every row, so the name is cut and searched once, without taking the path apart.
                month = F.lit(r"(?<![0-9A-Za-z-])\d{4}-(?:0[1-9]|1[0-2])(?![0-9A-Za-z-])")
                out.append(F.regexp_substr(_delivered_name(), month).alias(name))
        else:
            out.append(F.lit(None).cast(dtype).alias(name))
    extra = [F.col(c) for c in df.columns if c not in RAW_NAMES]
    return df.select(*out, *extra)


def delivered_files(spark: SparkSession, paths: Sequence[str]) -> list[str]:
    """What was delivered under ``paths`` (files, folders or patterns): single files, and folders of part files.

    The part files of a folder come from one write and share its schema, so a folder counts as one file however many it has.
    """
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    found: list[str] = []

    def visit(system, status) -> None:
        if not status.isDirectory():
            found.append(status.getPath().toString())
            return
        inside = [s for s in system.listStatus(status.getPath()) if s.getPath().getName()[0] not in "._"]
        parts = [s for s in inside if s.getPath().getName().startswith("part-") and not s.isDirectory()]
        if parts:
            found.append(status.getPath().toString())
        for other in inside:
            if other not in parts:
                visit(system, other)

    for path in paths:
        place = jvm.org.apache.hadoop.fs.Path(path)
        system = place.getFileSystem(conf)
        for status in system.globStatus(place) or []:
            visit(system, status)
    return sorted(found)


def _schema_groups(spark: SparkSession, paths: Sequence[str]) -> list[tuple[T.StructType, list[str]]]:
    """The delivered files by schema, each checked."""
    groups: dict[str, tuple[T.StructType, list[str]]] = {}
    for file in delivered_files(spark, paths):
        schema = spark.read.parquet(file).schema
        try:
            check_raw_schema(schema)
        except RawSchemaError as problem:
            raise RawSchemaError(f"{file}: {problem}") from None
        groups.setdefault(schema.json(), (schema, []))[1].append(file)
    return list(groups.values())


def check_delivered_files(spark: SparkSession, paths: str | Sequence[str]) -> None:
    """Raise :class:`RawSchemaError` unless every file under ``paths`` has the required columns."""
    _schema_groups(spark, [paths] if isinstance(paths, str) else list(paths))


def _newest(rows: DataFrame) -> DataFrame:
    """Of each month, the rows of the delivery that came last.

    Deliveries are compared by a row for each month and file, so that the trips are only counted and looked up.
    """
    files = rows.groupBy(F.col("source_month").alias("_month"), F.col("_file").alias("_from")).agg(F.max("_changed").alias("_changed"))
    dated = files.withColumn("_delivery", F.regexp_replace("_from", r"/part-[^/]*$", ""))
    last = F.max(F.struct("_changed", "_delivery")).over(Window.partitionBy("_month"))
    newest = dated.withColumn("_last", last).filter("_delivery = _last._delivery").select("_month", "_from")
    kept = rows.join(F.broadcast(newest), F.col("source_month").eqNullSafe(F.col("_month")) & (F.col("_file") == F.col("_from")))
    return kept.drop("_file", "_changed", "_month", "_from")


def read_raw_trips(
    spark: SparkSession, paths: str | Sequence[str], source_month: str | None = None, newest_only: bool = False
) -> DataFrame:
    """Read raw trip Parquet files (local, HDFS or an object store), check each one, and conform them.

    Credentials and endpoints of an object store come from the session's
    ``spark.hadoop.fs.*`` settings, never from here.

    With ``newest_only``, a month that several deliveries hold is read from the last one
    alone.  A delivery is a file, or a folder of part files, and holds whole months.
    """
    path_list = [paths] if isinstance(paths, str) else list(paths)
    groups = _schema_groups(spark, path_list)
    if newest_only:
        dated = ["*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.file_modification_time").alias("_changed")]
        frames = [conform_raw_trips(spark.read.parquet(*files).select(*dated), source_month) for _, files in groups]
        rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
        return _newest(rows) if sum(len(files) for _, files in groups) > 1 else rows.drop("_file", "_changed")
    if len(groups) < 2:
        return conform_raw_trips(spark.read.parquet(*path_list), source_month)
    # Folders named like source_month=2023-01 keep their column when read below their common base.
    reader = spark.read.option("basePath", path_list[0]) if len(path_list) == 1 and "*" not in path_list[0] else spark.read
    frames = [conform_raw_trips(reader.parquet(*files), source_month) for _, files in groups]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
