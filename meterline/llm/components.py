"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterline.llm.staging import stage


def connected(links: DataFrame) -> DataFrame:
    """Per node of ``links`` (a, b): ``node`` and ``root``, the smallest node of its component.

    Every node points to its smallest neighbour, and that neighbour's neighbours
    are linked to it in turn, until nothing changes: large-star and small-star steps,
    of which a logarithmic number suffices.
    """
    edges = stage(links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    mark = None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("low")).select(F.col("a").alias("_a"), F.least("_a", "low").alias("low"))
        large = both.join(least, F.col("a") == F.col("_a")).filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        # After the first step a node's larger neighbours hang on its smallest one; then its smaller ones do.
        large = large.union(least.filter("low < _a").select("_a", "low")).distinct()
        low = large.groupBy("a").agg(F.min("b").alias("low")).withColumnRenamed("a", "_a")
        small = large.join(low, F.col("a") == F.col("_a")).select(F.col("b").alias("a"), F.col("low").alias("b")).filter("a <> b")
        edges = stage(small.union(low.select("_a", "low")).distinct(), "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == mark:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(edges.select("b", "b").distinct())
        mark = now


__all__ = ["connected"]
