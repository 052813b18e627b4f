"""Per-group quantiles: Spark's approximate one, and an exact order statistic.

The exact value at position ``k = ceil(p * n)`` is found without sorting a
whole group in one task:

1. One pass counts, per group, the rows in each of some thousand buckets that
   follow the order of the values.  Tasks add up their own counts first, so a
   group holding a third of all data costs no more than a small one.  A
   running sum over the buckets tells which one holds position ``k``.
2. A second pass counts the single values of that bucket alone and finds the
   one where the running count reaches ``k``.

NaN sorts above every number, as Spark orders doubles.
``percentile_approx`` does not order NaN that way, so the approximate quantile
counts NaN values apart.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterline.sources.constant import constant_frame

_ALL = "_all_rows"


def _is_floating(dtype: T.DataType) -> bool:
    return isinstance(dtype, (T.DoubleType, T.FloatType))


def approx_quantile_by(
    df: DataFrame, value: str, p: float, groups: Sequence[str] = (), accuracy: int = 1000
) -> DataFrame:
    """Lazy per-group approximate quantile: ``groups..., n_rows, cutoff``.

    ``cutoff`` is a value of the data whose rank lies within ``n / accuracy``
    of ``p * n``.  NaN values are ranked last: when the quantile falls among
    them the result is NaN.
    """
    v = F.col(value)
    floating = _is_floating(df.schema[value].dataType)
    not_null = df.filter(v.isNotNull())
    if floating:
        ranked = F.when(F.isnan(v), F.lit(float("inf"))).otherwise(v)
        aggs = [
            F.count("*").alias("n_rows"),
            F.percentile_approx(ranked, p, accuracy).alias("_q"),
            F.count_if(F.isnan(v)).alias("_n_nan"),
            F.count_if(v == F.lit(float("inf"))).alias("_n_inf"),
        ]
        grouped = not_null.groupBy(*groups).agg(*aggs) if groups else not_null.agg(*aggs)
        cutoff = (
            F.when(
                (F.col("_q") == F.lit(float("inf"))) & (F.col("_n_nan") > 0) & (F.col("_n_inf") == 0),
                F.lit(float("nan")),
            )
            .otherwise(F.col("_q"))
            .cast("double")
        )
        return grouped.select(*groups, "n_rows", cutoff.alias("cutoff"))
    aggs = [F.count("*").alias("n_rows"), F.percentile_approx(v, p, accuracy).alias("cutoff")]
    grouped = not_null.groupBy(*groups).agg(*aggs) if groups else not_null.agg(*aggs)
    return grouped


def exact_quantile_by(df: DataFrame, value: str, p: float, groups: Sequence[str] = (), rank: int | None = None) -> DataFrame:
    """Exact per-group order statistic; returns a small DataFrame.

    Columns: ``groups..., n_rows, k, cutoff, n_below, n_equal`` where
    ``cutoff`` is the ``k = ceil(p * n_rows)``-th smallest non-null value,
    ``n_below`` counts values strictly below it and ``n_equal`` values equal
    to it.  Nulls are ignored.  ``rank`` replaces ``ceil(p * n_rows)`` by a
    fixed position.
    """
    return exact_quantiles_by(df, value, [p], groups, None if rank is None else [rank]).drop("quantile")


#: Buckets for each doubling of a value, and the bits by which integers beyond 2^47 are grouped.
OCTAVE, FAR_BITS = 256, 47


def _bucket(v: Column, floating: bool) -> Column:
    """A whole number that never falls as ``v`` grows; never null, or joins on it would filter the values by computing it once more."""
    return F.coalesce(_place(v, floating), F.lit(0).cast("long"))


def _place(v: Column, floating: bool) -> Column:
    size = F.abs(v.cast("double"))
    near = F.when(v == 0, 0).otherwise(F.floor(F.log2(size) * OCTAVE) + 1100 * OCTAVE)
    signed = F.when(v < 0, -near).otherwise(near).cast("long")
    top = F.lit(1 << 40).cast("long")
    if floating:
        return F.when(F.isnan(v), top + 1).when(v == float("inf"), top).when(v == float("-inf"), -top).otherwise(signed)
    # Hashes fill the whole range evenly, where doublings would leave half of them in a few hundred buckets.
    far = F.shiftright(v, FAR_BITS)
    return F.when(far > 0, top + far).when(far < -1, far - top).otherwise(signed)


def exact_quantiles_by(
    df: DataFrame, value: str, ps: Sequence[float], groups: Sequence[str] = (), ranks: Sequence[int] | None = None
) -> DataFrame:
    """Several exact order statistics per group from the same two passes.

    Columns: ``groups..., quantile, n_rows, k, cutoff, n_below, n_equal``,
    one row per group and entry of ``ps``.  Both passes end in one row per group
    and quantile, which is collected; the rows themselves never leave the executors.
    """
    spark = df.sparkSession
    groups, ps = list(groups), list(ps)
    dtype = df.schema[value].dataType
    floating = _is_floating(dtype)
    keys = groups or [_ALL]
    v = F.col(value) if floating else F.col(value).cast("long")
    base = df.select(*[F.col(g) for g in groups], v.alias("_v")).filter(F.col("_v").isNotNull())
    if not groups:
        base = base.withColumn(_ALL, F.lit(0))
    base = base.withColumn("_bucket", _bucket(F.col("_v"), floating))

    # Position k of each quantile, as ceil(p * n) in whole numbers, p taken as it is written.
    n = F.col("_n")
    at = [F.greatest(F.lit(1), F.least(n, F.ceil(n * F.lit(Decimal(repr(p)))) if ranks is None else F.lit(ranks[q]))).cast("long") for q, p in enumerate(ps)]
    asked = F.explode(F.array(*[F.struct(F.lit(q).alias("_q"), k.alias("_k")) for q, k in enumerate(at)])).alias("_ask")
    group = Window.partitionBy(*keys)
    counts = base.groupBy(*keys, "_bucket").agg(F.count("*").alias("_c")).withColumn("_n", F.sum("_c").over(group))
    summed = counts.withColumn("_to", F.sum("_c").over(group.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    placed = summed.select("*", asked).filter((F.col("_to") >= F.col("_ask._k")) & (F.col("_to") - F.col("_c") < F.col("_ask._k")))
    hits = placed.select(*keys, "_bucket", "_ask._q", "_ask._k", "_n", (F.col("_to") - F.col("_c")).alias("_from"))
    wanted = constant_frame(spark, [tuple(r) for r in hits.collect()], hits.schema)

    values = base.join(F.broadcast(wanted), [*keys, "_bucket"]).groupBy(*keys, "_q", "_k", "_n", "_from", "_v").agg(F.count("*").alias("_c"))
    within = Window.partitionBy(*keys, "_q").orderBy("_v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = values.withColumn("_to", F.col("_from") + F.sum("_c").over(within))
    found = ranked.filter((F.col("_to") >= F.col("_k")) & (F.col("_to") - F.col("_c") < F.col("_k")))
    quantile = F.get(F.array(*[F.lit(float(p)) for p in ps]), F.col("_q"))
    out = found.select(
        *groups, quantile.alias("quantile"), F.col("_n").alias("n_rows"), F.col("_k").alias("k"), F.col("_v").cast(dtype).alias("cutoff"),
        (F.col("_to") - F.col("_c")).alias("n_below"), F.col("_c").alias("n_equal"),
    )
    return constant_frame(spark, sorted((tuple(r) for r in out.collect()), key=str), out.schema)


def counted_quantiles(df: DataFrame, values: Sequence[str], ps: dict[str, float], groups: Sequence[str]) -> DataFrame:
    """Exact order statistics of several columns for many groups: one column ``<value>_<name>`` for each entry of ``ps``.

    Meant for values that repeat, such as amounts in cents: equal values become one row with their
    count before anything is put in order.  Nulls are ignored, and NaN comes last.
    """
    named = F.array(*[F.struct(F.lit(c).alias("name"), F.col(c).cast("double").alias("value")) for c in values])
    counts = df.select(*groups, F.explode(named).alias("v")).groupBy(*groups, "v.name", "v.value").agg(F.count("*").alias("_n"))
    group = Window.partitionBy(*groups, "name")
    known = counts.filter(F.col("value").isNotNull()).withColumn("_total", F.sum("_n").over(group))
    reached = known.withColumn("_rank", F.sum("_n").over(group.orderBy("value").rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    # ceil(p * n) in whole numbers, as p is written.
    rank = lambda p: F.ceil(F.col("_total") * F.lit(Decimal(repr(p))))
    least = lambda c, p: F.min(F.when((F.col("name") == c) & (F.col("_rank") >= rank(p)), F.col("value")))
    return reached.groupBy(*groups).agg(*[least(c, p).alias(f"{c}_{name}") for c in values for name, p in ps.items()])


__all__ = ["approx_quantile_by", "counted_quantiles", "exact_quantile_by", "exact_quantiles_by"]
