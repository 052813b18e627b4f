"""Approximate nearest neighbours by cosine: a hierarchical k-means tree, searched best bin first.

The tree is fitted on at most ``SAMPLE`` vectors and every vector is put into a
leaf.  A query visits leaves in the order in which a priority queue over the tree's
nodes yields them.  How many leaves it visits is calibrated: as few as find the
target share of true neighbours for vectors of the sample.

Leaves that follow each other in the tree lie together in a region, which one task
searches.  A query goes to a region once, with the list of leaves to visit there, so
vectors without clusters, which need most leaves visited, cost few rows.

Vectors that are null, zero, or hold null or non-finite components take no part.  Of
vectors of several lengths, only those of the most common length do, the shortest if
several are as common.  Of equal vectors, only those with the smallest ids can
be among the nearest of any query, so the others are left out of the leaves, without
changing a result.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterline.llm.staging import stage

#: Vectors that the tree is fitted and calibrated on, children of a node, and sample vectors of a leaf at most.
SAMPLE = 20_000
BRANCHES = 12
LEAF_SAMPLE = 80
#: Sample vectors that calibrate the search, and the share of their true neighbours to find.
CALIBRATE = 400
RECALL = 0.98
#: Vectors of a region; a larger leaf is a region of its own, in several parts.
BLOCK = 10_000
#: Queries that one task compares with a region; beyond it, other tasks search the region for the rest.
ASKS = 20_000


@dataclass
class Tree:
    """``children[n]`` lists the nodes below node n; a leaf has none and has a number in ``leaf``."""

    centres: list[np.ndarray] = field(default_factory=list)
    children: list[list[int]] = field(default_factory=list)
    leaf: list[int] = field(default_factory=list)
    leaves: int = 0

    def freeze(self) -> Tree:
        self.below = [np.stack([self.centres[c] for c in kids]) if kids else None for kids in self.children]
        return self

    def assign(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each unit vector: the nearest child, from the root down."""
        out = np.zeros(len(vectors), np.int32)
        todo = [(0, np.arange(len(vectors)))]
        while todo:
            node, rows = todo.pop()
            if self.below[node] is None:
                out[rows] = self.leaf[node]
            elif len(rows):
                near = (vectors[rows] @ self.below[node].T).argmax(1)
                todo += [(child, rows[near == k]) for k, child in enumerate(self.children[node])]
        return out

    def visit(self, vector: np.ndarray) -> Iterator[int]:
        """Leaves from the most to the least promising: always open the queue's best node."""
        queue = [(-2.0, 0)]
        while queue:
            _, node = heapq.heappop(queue)
            if self.below[node] is None:
                yield self.leaf[node]
            else:
                for score, child in zip((self.below[node] @ vector).tolist(), self.children[node], strict=True):
                    heapq.heappush(queue, (-score, child))


def _centres(vectors: np.ndarray, count: int, random: np.random.Generator) -> np.ndarray:
    centres = vectors[random.choice(len(vectors), count, replace=False)]
    for _ in range(8):
        near = (vectors @ centres.T).argmax(1)
        for k in range(count):
            own = vectors[near == k]
            if len(own):
                centre = own.sum(0)
                centres[k] = centre / max(np.linalg.norm(centre), 1e-12)
    return centres


def fit_tree(vectors: np.ndarray, seed: int = 0) -> Tree:
    """Split unit vectors by k-means until each leaf has few of them."""
    tree, random = Tree(), np.random.default_rng(seed)

    def grow(rows: np.ndarray, centre: np.ndarray) -> int:
        node = len(tree.centres)
        tree.centres.append(centre)
        tree.children.append([])
        tree.leaf.append(-1)
        if len(rows) > LEAF_SAMPLE:
            centres = _centres(vectors[rows], BRANCHES, random)
            near = (vectors[rows] @ centres.T).argmax(1)
            if (np.bincount(near, minlength=BRANCHES) < len(rows)).all():
                tree.children[node] = [grow(rows[near == k], centres[k]) for k in range(BRANCHES) if (near == k).any()]
                return node
        tree.leaf[node] = tree.leaves
        tree.leaves += 1
        return node

    grow(np.arange(len(vectors)), np.zeros(vectors.shape[1], vectors.dtype))
    return tree.freeze()


def calibrate(tree: Tree, vectors: np.ndarray, k: int, recall: float = RECALL) -> int:
    """The least number of leaves to visit that finds the share ``recall`` of true neighbours within the sample."""
    leaf = tree.assign(vectors)
    needed = []
    for i in range(min(CALIBRATE, len(vectors))):
        scores = vectors @ vectors[i]
        scores[i] = -2
        order = {own: n for n, own in enumerate(tree.visit(vectors[i]), 1)}
        needed += [order[int(leaf[j])] for j in np.argsort(-scores)[: min(k, len(vectors) - 1)]]
    return int(np.quantile(needed, recall, method="higher")) if needed else 1


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Vectors of one length, without nulls, as rows."""
    if not len(column):
        return np.zeros((0, 0))
    flat = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return flat.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True) if len(vectors) else vectors


def usable(vector: Column) -> Column:
    """Whether a vector takes part."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def regions(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The region of each leaf, given all leaves' sizes in tree order, and the number of parts of each region."""
    region, held = np.zeros(len(sizes), np.int32), [0]
    for leaf, size in enumerate(sizes.tolist()):
        if held[-1] and held[-1] + size > BLOCK:
            held.append(0)
        region[leaf] = len(held) - 1
        held[-1] += size
    return region, np.maximum(1, -(-np.array(held) // BLOCK))


def _search(asks: np.ndarray, visits: pa.Array, vectors: np.ndarray, leaf: np.ndarray) -> np.ndarray:
    """Products of each query with the vectors of the leaves that it visits, and -2 elsewhere; ``leaf`` ascends."""
    scores = np.full((len(asks), len(vectors)), -2.0)
    leaves = visits.flatten().to_numpy()
    asking = np.repeat(np.arange(len(asks)), visits.value_lengths().to_numpy())
    order = np.argsort(leaves, kind="stable")
    leaves, asking = leaves[order], asking[order]
    for own in np.unique(leaves):
        who = asking[np.searchsorted(leaves, own) : np.searchsorted(leaves, own, "right")]
        low, high = np.searchsorted(leaf, own), np.searchsorted(leaf, own, "right")
        scores[who, low:high] = asks[who] @ vectors[low:high].T
    return scores


def _nearest(k: int):
    """The k nearest of a region's vectors for each query that comes there."""

    def search(key: tuple, queries: pa.Table, members: pa.Table) -> pa.Table:
        out: list[tuple[np.ndarray, ...]] = []
        if queries.num_rows and members.num_rows:
            members = members.sort_by("leaf")
            vectors, ids, leaf = _matrix(members.column("vector")), members.column("vec_id").to_numpy(), members.column("leaf").to_numpy()
            norms = np.sqrt((vectors * vectors).sum(1))
            unit = vectors / norms[:, None]
            for low in range(0, queries.num_rows, 256):
                some = queries.slice(low, 256)
                asks, ask_ids = _matrix(some.column("vector")), some.column("query_id").to_numpy()
                ask_norms = np.sqrt((asks * asks).sum(1))
                rough = _search(asks / ask_norms[:, None], some.column("leaves").combine_chunks(), unit, leaf)
                rough[ask_ids[:, None] == ids] = -2
                level = np.partition(rough, -k, axis=1)[:, -k] if len(ids) > k else np.full(len(asks), -1.5)
                ask, near = np.nonzero(rough >= np.maximum(level - 1e-9, -1.5)[:, None])
                # Summed row by row, equal vectors get equal scores wherever they lie.
                score = (vectors[near] * asks[ask]).sum(1) / (norms[near] * ask_norms[ask])
                order = np.lexsort((ids[near], -score, ask))
                ask, near, score = ask[order], near[order], score[order]
                best = np.arange(len(ask)) - np.searchsorted(ask, ask) < k
                out.append((ask_ids[ask[best]], ids[near[best]], score[best]))
        columns = [np.concatenate([x[i] for x in out]) if out else [] for i in range(3)]
        return pa.table({"query_id": pa.array(columns[0], pa.int64()), "vec_id": pa.array(columns[1], pa.int64()), "score": pa.array(columns[2], pa.float64())})

    return search


def _entry(values: np.ndarray, at: Column) -> Column:
    """The value at a place of a constant list."""
    return F.get(F.split(F.lit(",".join(map(str, values.tolist()))), ",").cast("array<int>"), at)


def nearest_neighbours(table: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """query_id, rank from 1, vec_id and score (the cosine) of each query's k nearest other rows; ties go to the smaller vec_id."""
    spark = table.sparkSession
    rows = table.select("vec_id", F.col("embedding").cast("array<double>").alias("vector"), is_query.alias("asks")).filter("vec_id IS NOT NULL").filter(usable(F.col("vector")))
    lengths = rows.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), "length").take(2)
    if len(lengths) > 1:
        rows = rows.filter(F.size("vector") == lengths[0]["length"])
    same = Window.partitionBy(F.xxhash64("vector"), "vector").orderBy("vec_id")
    distinct = rows.select("vec_id", "vector").withColumn("copy", F.row_number().over(same)).filter(F.col("copy") <= k + 1)
    sample = distinct.filter("copy = 1").select("vector").orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).toArrow()
    if not sample.num_rows:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    unit = _unit(_matrix(sample.column("vector")))
    tree = fit_tree(unit)
    visits = calibrate(tree, unit, k)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                leaf = tree.assign(_unit(_matrix(batch.column("vector"))))
                yield pa.record_batch([batch.column("vec_id"), batch.column("vector"), pa.array(leaf)], ["vec_id", "vector", "leaf"])

    placed = stage(distinct.select("vec_id", "vector").mapInArrow(place, "vec_id long, vector array<double>, leaf int"), "leaves")
    sizes = np.zeros(tree.leaves, np.int64)
    for leaf, size in placed.groupBy("leaf").count().collect():  # one row per leaf; the sample bounds their number
        sizes[leaf] = size
    region, parts = regions(sizes)

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            source, where, leaves = [], [], []
            for i, vector in enumerate(_unit(_matrix(batch.column("vector")))):
                seen, chosen = 0, {}
                for n, leaf in enumerate(tree.visit(vector)):
                    if n >= visits and seen > k:
                        break
                    seen += sizes[leaf]
                    if sizes[leaf]:
                        chosen.setdefault(int(region[leaf]), []).append(leaf)
                source += [i] * len(chosen)
                where += chosen
                leaves += chosen.values()
            at = pa.array(source, pa.int64())
            yield pa.record_batch([batch.column("vec_id").take(at), batch.column("vector").take(at), pa.array(where, pa.int32()), pa.array(leaves, pa.list_(pa.int32()))], ["query_id", "vector", "region", "leaves"])

    asked = stage(rows.filter("asks").select("vec_id", "vector").mapInArrow(ask, "query_id long, vector array<double>, region int, leaves array<int>"), "visits")
    crowds = np.ones(len(parts), np.int64)
    for where, count in asked.groupBy("region").count().collect():  # no more regions than leaves
        crowds[where] = -(-count // ASKS)
    # Each part of a region meets each crowd of its queries in one task.
    every = lambda counts: F.explode(F.sequence(F.lit(0), _entry(counts, F.col("region")) - 1))
    one_of = lambda column, counts: F.pmod(F.xxhash64(column), _entry(counts, F.col("region"))).cast("int")
    queries = asked.withColumn("crowd", one_of("query_id", crowds)).withColumn("part", every(parts))
    members = placed.withColumn("region", _entry(region, F.col("leaf"))).withColumn("part", one_of("vec_id", parts)).withColumn("crowd", every(crowds))
    task = ["region", "part", "crowd"]
    found = queries.groupBy(*task).cogroup(members.groupBy(*task)).applyInArrow(_nearest(k), "query_id long, vec_id long, score double")
    ranked = found.withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")))
    return ranked.filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


__all__ = ["Tree", "calibrate", "fit_tree", "nearest_neighbours", "regions", "usable"]
