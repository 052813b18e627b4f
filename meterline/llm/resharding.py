"""Move documents between shards of a corpus so that sizes become even and the fewest bytes move.

The sizes of the old shards and the room in the new ones form a flow problem
whose cheapest solution says how many bytes go from which shard to which.  It has
a node per shard, so it is small however large the corpus is.  Documents of a
shard queue in a random order, and each transfer takes its share of the queue.

A document's size is its UTF-8 bytes and 8 for its id; a null text has no bytes.
Repeated rows move on their own.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterline.llm.staging import block_of, block_starts, blocks_for, stage, total_within

#: A document larger than this part of a shard is placed on its own; at most this many fill a shard.
LARGE_PER_SHARD = 64


def cheapest_transfers(supply: Sequence[int], room: Sequence[int], cost: Sequence[Sequence[int]]) -> list[list[int]]:
    """Bytes to send from each old to each new shard at the least cost: successive shortest augmenting paths.

    ``cost[i][j]`` is the price of a byte from i to j.  The sums of supply and room must agree.
    """
    olds, news = range(len(supply)), range(len(room))
    left, free = list(supply), list(room)
    flow = [[0] * len(room) for _ in olds]
    while any(left):
        # Bellman-Ford from every old shard with bytes left; a transfer made earlier may be taken back.
        to_old = [0 if left[i] else None for i in olds]
        to_new: list[int | None] = [None] * len(room)
        back_old, back_new = [-1] * len(supply), [-1] * len(room)
        changed = True
        while changed:
            changed = False
            for i in olds:
                for j in news:
                    if to_old[i] is not None and (to_new[j] is None or to_old[i] + cost[i][j] < to_new[j]):
                        to_new[j], back_new[j], changed = to_old[i] + cost[i][j], i, True
                    if flow[i][j] and to_new[j] is not None and (to_old[i] is None or to_new[j] - cost[i][j] < to_old[i]):
                        to_old[i], back_old[i], changed = to_new[j] - cost[i][j], j, True
        end = min((j for j in news if free[j]), key=lambda j: to_new[j])
        path, j = [], end
        while True:
            i = back_new[j]
            path.append((i, j, 1))
            if back_old[i] < 0:
                break
            j = back_old[i]
            path.append((i, j, -1))
        amount = min([left[i], free[end], *(flow[a][b] for a, b, sign in path if sign < 0)])
        for a, b, sign in path:
            flow[a][b] += sign * amount
        left[i] -= amount
        free[end] -= amount
    return flow


def _fair_room(wanted: list[float], total: int) -> list[int]:
    """Whole numbers in proportion to ``wanted`` (negative counts as none) that add up to ``total``."""
    wanted = [max(0.0, x) for x in wanted]
    scale = total / sum(wanted) if sum(wanted) else 0
    room = [int(x * scale) for x in wanted]
    room[max(range(len(room)), key=lambda j: wanted[j])] += total - sum(room)
    return room


def reshard(documents: DataFrame, old_shard: Column, shards: int, weights: Sequence[float] | None = None) -> DataFrame:
    """The documents with ``size``, ``old_shard``, their new ``shard``, and ``slot``, their place in it from 0.

    ``old_shard`` is an int from 0; ``weights`` are the relative capacities of the
    new shards, equal by default.  New shard k is old shard k after the move, so
    what stays there costs nothing.  Columns named like the added ones are replaced.
    """
    spark = documents.sparkSession
    # The old shard may itself be one of the columns that are replaced.
    rows = documents.withColumn("_from_shard", old_shard.cast("int")).drop("size", "old_shard", "shard", "slot").withColumnRenamed("_from_shard", "old_shard").select(
        "*",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 8).cast("long").alias("size"),
        F.xxhash64("doc_id", F.lit(7)).alias("_place"),
    )
    light = stage(rows.select("doc_id", "old_shard", "size", "_place"), "reshard-sizes")
    total, count = light.agg(F.coalesce(F.sum("size"), F.lit(0)), F.count("*")).first()
    weights = list(weights or [1.0] * shards)
    capacity = [total * w / sum(weights) for w in weights]

    # At most shards * LARGE_PER_SHARD documents can be this large, whatever the corpus holds.
    least = total // (shards * LARGE_PER_SHARD) + 1
    large = light.filter(F.col("size") > least).groupBy("old_shard", "doc_id", "size").count().orderBy(F.desc("size"), "doc_id").collect()
    placed_large, room = [], capacity[:]
    for old, doc_id, size, copies in large:
        stays = old < shards and room[old] >= size * copies
        new = old if stays else max(range(shards), key=lambda j: room[j])
        room[new] -= size * copies
        placed_large.append((old, doc_id, size, new))

    small = dict(light.filter(F.col("size") <= least).groupBy("old_shard").agg(F.sum("size")).collect())
    olds = sorted(small)
    cost = [[0 if i == j else 1 for j in range(shards)] for i in olds]
    flow = cheapest_transfers([small[i] for i in olds], _fair_room(room, sum(small.values())), cost) if olds else []
    cuts = []
    for old, row in zip(olds, flow, strict=True):
        upto = 0
        own = []
        for new, amount in enumerate(row):
            if amount:
                upto += amount
                own.append((upto, new))
        cuts.append((old, own))

    blocks = blocks_for(count)
    counted = F.when(F.col("size") <= least, F.col("size")).otherwise(0)
    block = block_of(F.col("_place"), blocks)
    transfers = spark.createDataFrame(cuts, "old_shard int, cuts array<struct<upto: long, shard: int>>")
    alone = spark.createDataFrame(placed_large, "_old int, _id long, _bytes long, _shard int")

    def assign(table: DataFrame, starts: DataFrame) -> DataFrame:
        ranked = total_within(table.withColumn("_counted", counted).withColumn("_block", block), starts, "old_shard", "_place", "size", "_counted", "_before")
        by_flow = F.coalesce(F.get(F.filter("cuts", lambda c: c["upto"] * 2 > F.col("_before") * 2 + F.col("size")), F.lit(0)), F.get("cuts", F.size("cuts") - 1))["shard"]
        same = (F.col("_old") == F.col("old_shard")) & F.col("_id").eqNullSafe(F.col("doc_id")) & (F.col("_bytes") == F.col("size"))
        return ranked.join(F.broadcast(alone), same, "left").withColumn("shard", F.coalesce("_shard", by_flow))

    starts = block_starts(light.withColumn("_counted", counted).withColumn("_block", block), "old_shard", "_counted").join(transfers, "old_shard", "left")
    # Where each block's documents start in each new shard.
    groups = assign(light, starts).groupBy("old_shard", "_block", "shard").count()
    earlier = Window.partitionBy("shard").orderBy("old_shard", "_block").rowsBetween(Window.unboundedPreceding, -1)
    first = groups.select("old_shard", "_block", F.struct("shard", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("slot")).alias("_first"))
    slots = first.groupBy("old_shard", "_block").agg(F.map_from_entries(F.collect_list("_first")).alias("_slots"))
    starts = stage(starts.join(slots, ["old_shard", "_block"]), "reshard-blocks")
    inside = Window.partitionBy("old_shard", "_block", "shard").orderBy("_place", "size")
    slot = F.element_at("_slots", F.col("shard")) + F.row_number().over(inside) - 1
    return assign(rows, starts).withColumn("slot", slot.cast("long")).select(*rows.drop("_place").columns, "shard", "slot")


def write_shards(resharded: DataFrame, path: str, only: Sequence[int] | None = None) -> None:
    """Write documents to a folder per shard, in few files each; ``only`` names the shards to rewrite, the others stay."""
    rows = resharded if only is None else resharded.filter(F.col("shard").isin(list(only)))
    spread = rows.hint("rebalance", "shard")
    spread.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").option("compression", "zstd").partitionBy("shard").parquet(path)


def affected_shards(resharded: DataFrame, shards: int) -> list[int]:
    """Shards that gain or lose documents; the files of the others can stay."""
    moved = resharded.filter(F.col("old_shard") != F.col("shard"))
    both = moved.select(F.explode(F.array("old_shard", "shard")).alias("shard")).filter(F.col("shard") < shards)
    return sorted(r.shard for r in both.distinct().collect())


def read_shards(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


__all__ = ["LARGE_PER_SHARD", "affected_shards", "cheapest_transfers", "read_shards", "reshard", "write_shards"]
