"""Dense surrogate keys without a single-task window.

``row_number()`` over an unpartitioned window moves every row into one task,
and ``monotonically_increasing_id()`` leaves gaps between partitions.  Here
the rows are stored in files that each hold one group.  The files' row counts
become running offsets, and every row gets ``start + offset(file) + place in
its file``.  The result is exactly ``start .. start + n - 1``, and the rows are
neither sorted nor moved, however they are dealt to tasks when read.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterline.sources.parquet import write_partitioned
from meterline.workspace import new_work_dir


def assign_dense_ids(
    df: DataFrame,
    start: int = 1,
    id_column: str = "trip_id",
    order_by: Sequence[str] = (),
    materialized: bool = False,
    file_rows: DataFrame | None = None,
) -> DataFrame:
    """Number the rows of ``df`` densely from ``start``.

    Rows are grouped by ``order_by`` (for instance the source month, so one
    month's ids precede the next month's); order inside a group is open,
    which is right for rows that carry no key of their own.  ``materialized``
    says that ``df`` is read straight from Parquet files partitioned by ``order_by``.  A caller that
    has already counted the rows of those files passes the counts as ``file_rows``: the columns of
    ``order_by``, ``_file`` (its path) and ``_n``.
    """
    spark, order = df.sparkSession, list(order_by)
    staged = df
    if not materialized:
        path = new_work_dir(spark, "numbered-rows")
        # Folders are named after copies of the columns, as they cannot tell an empty text from null.
        copies = [T.StructField(f"_by_{c}", df.schema[c].dataType) for c in order]
        write_partitioned(df.select("*", *[F.col(c).alias(f"_by_{c}") for c in order]), path, [c.name for c in copies])
        staged = spark.read.schema(T.StructType([*df.schema.fields, *copies])).parquet(path)
        order = [c.name for c in copies]
    placed = staged.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_place"))
    # One row per file: small, sized by the number of tasks that wrote them.
    files = placed.groupBy(*order, "_file").agg(F.count("*").alias("_n")) if file_rows is None else file_rows
    running = Window.orderBy(*order, "_file").rowsBetween(Window.unboundedPreceding, -1)
    offsets = files.select("_file", F.coalesce(F.sum("_n").over(running), F.lit(0)).alias("_offset"))
    numbered = placed.join(F.broadcast(offsets), "_file")
    return numbered.select((F.lit(start) + F.col("_offset") + F.col("_place")).cast("long").alias(id_column), *df.columns)


__all__ = ["assign_dense_ids"]
