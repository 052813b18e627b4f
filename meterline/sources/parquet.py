"""Parquet sinks and Hadoop file-system helpers for the stored tables."""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


#: How many partitions a task writes side by side; only rows of further ones are sorted.
OPEN_PARTITIONS = 64
_OPEN_SETTING = "spark.sql.maxConcurrentOutputFileWriters"


def write_partitioned(df: DataFrame, path: str, partition_by: list[str], mode: str = "error", **options: str) -> None:
    """Write ``df`` partitioned by ``partition_by``.

    By default Spark sorts each task's rows by partition, holding them in memory.  Tables here
    have few partitions in a task (source months), so their files are written side by side instead.
    """
    settings = df.sparkSession.conf
    before = settings.get(_OPEN_SETTING, None)
    settings.set(_OPEN_SETTING, str(OPEN_PARTITIONS))
    try:
        df.write.mode(mode).options(**options).partitionBy(*partition_by).parquet(path)
    finally:
        settings.unset(_OPEN_SETTING) if before is None else settings.set(_OPEN_SETTING, before)


def write_replacing_partitions(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Write ``df`` partitioned by ``partition_by``, replacing only the partitions it holds.

    Other partitions stay untouched, so rerunning one month replaces that
    month and never duplicates it.
    """
    write_partitioned(df, path, partition_by, mode="overwrite", partitionOverwriteMode="dynamic")


def write_replacing(df: DataFrame, path: str) -> None:
    """Replace the whole table at ``path`` with ``df``."""
    df.write.mode("overwrite").parquet(path)


def append(df: DataFrame, path: str) -> None:
    """Append ``df`` to the table at ``path``."""
    df.write.mode("append").parquet(path)


def read_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a stored table with its declared schema (an empty table reads as no rows)."""
    return spark.read.schema(schema).parquet(path)


def stored_partitions(table: DataFrame, partition_by: list[str]) -> set[tuple[str | None, ...]]:
    """The partitions of a stored table, as texts, taken from the names of its folders without reading a row."""
    found = set()
    for file in table.inputFiles():
        folders = file.split("/")[-1 - len(partition_by) : -1]
        # Spark escapes a value in its folder's name, and that name once more in the file's address.
        values = [unquote(unquote(folder).removeprefix(f"{column}=")) for column, folder in zip(partition_by, folders, strict=True)]
        found.add(tuple(None if value == "__HIVE_DEFAULT_PARTITION__" else value for value in values))
    return found


def delete_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder this process created during the same run (staging output)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(conf)
    if fs.exists(p):
        fs.delete(p, True)


__all__ = ["append", "delete_own_folder", "read_table", "stored_partitions", "write_partitioned", "write_replacing", "write_replacing_partitions"]
