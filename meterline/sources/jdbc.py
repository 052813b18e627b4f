"""JDBC source and sink for an external relational warehouse.

The driver jar of the target database and its credentials come from the
caller (``spark.jars`` and ``properties``); nothing here names a database.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def write_jdbc(
    df: DataFrame,
    url: str,
    table: str,
    properties: Mapping[str, str],
    batch_size: int = 10_000,
    partitions: int | None = None,
) -> None:
    """Append ``df`` to an existing table; each task writes its rows in batches."""
    out = df.coalesce(partitions) if partitions else df
    (
        out.write.format("jdbc")
        .option("url", url)
        .option("dbtable", table)
        .option("batchsize", str(batch_size))
        .options(**dict(properties))
        .mode("append")
        .save()
    )


def read_jdbc(
    spark: SparkSession,
    url: str,
    table_or_query: str,
    properties: Mapping[str, str],
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    partitions: int = 1,
    fetch_size: int = 10_000,
) -> DataFrame:
    """Read a table or a ``SELECT`` in parallel ranges of a numeric column.

    A query is wrapped as a derived table.  With ``partition_column`` the
    read is split into ``partitions`` ranges between the bounds, each read by
    its own task.
    """
    source = table_or_query
    if table_or_query.lstrip().lower().startswith("select"):
        source = f"({table_or_query}) q"
    reader = (
        spark.read.format("jdbc")
        .option("url", url)
        .option("dbtable", source)
        .option("fetchsize", str(fetch_size))
        .options(**dict(properties))
    )
    if partition_column is not None:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(lower_bound))
            .option("upperBound", str(upper_bound))
            .option("numPartitions", str(partitions))
        )
    return reader.load()


__all__ = ["read_jdbc", "write_jdbc"]
