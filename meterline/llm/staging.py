"""Intermediate tables and running totals that no single task has to hold."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterline.workspace import new_work_dir


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write a table to the cluster's shared checkpoint folder and read it back, which cuts its lineage."""
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def blocks_for(rows: int) -> int:
    """Blocks a group is cut into for running totals: few rows each, at any number of rows."""
    return max(64, rows // 200_000)


def block_of(order: Column, blocks: int) -> Column:
    """The block of a uniform 64-bit hash; blocks ascend with the hash."""
    share = order.cast("double") / F.lit(2.0**64) + F.lit(0.5)
    return F.least(F.floor(share * blocks), F.lit(blocks - 1)).cast("int")


def block_starts(placed: DataFrame, group: str, amount: str) -> DataFrame:
    """Per group and ``_block``: the sum of ``amount`` over the group's earlier blocks, as ``_from``."""
    sums = placed.groupBy(group, "_block").agg(F.sum(amount).alias("_sum"))
    earlier = Window.partitionBy(group).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    return sums.select(group, "_block", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_from"))


def total_within(placed: DataFrame, starts: DataFrame, group: str, order: str, tie: str, amount: str, into: str) -> DataFrame:
    """Join the blocks' starts and add to each the running sum within the block."""
    inside = Window.partitionBy(group, "_block").orderBy(order, tie).rowsBetween(Window.unboundedPreceding, -1)
    joined = placed.join(starts, [group, "_block"])
    return joined.withColumn(into, F.col("_from") + F.coalesce(F.sum(amount).over(inside), F.lit(0)))


def running_total(rows: DataFrame, group: str, order: str, tie: str, amount: str, into: str, blocks: int, groups: DataFrame | None = None) -> DataFrame:
    """Add the sum of ``amount`` over the earlier rows of the same group, in the order of a uniform hash.

    Each group is cut into blocks by ``order``; sums per block give each block
    its start, so even a group with most rows is spread over many tasks.
    ``groups`` may hold one row per group, whose columns are added as well.
    """
    placed = rows.withColumn("_block", block_of(F.col(order), blocks))
    starts = block_starts(placed, group, amount)
    if groups is not None:
        starts = starts.join(groups, group)
    return total_within(placed, starts, group, order, tie, amount, into).drop("_block", "_from")


__all__ = ["block_of", "block_starts", "blocks_for", "running_total", "stage", "total_within"]
