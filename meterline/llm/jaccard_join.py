"""Join documents whose sets of word shingles have a high Jaccard similarity, by chosen paths.

Every set follows a path of sampled tokens: at each node it takes the shingle that
comes first in the node's random order, so two sets stay together with a
probability equal to their similarity.  Buckets that are small enough are compared
in full; the others are split by a further token.  Independent runs repeat this
until two sets at the threshold meet with the target probability.

Comparing uses sketches at first.  Documents that may be similar form groups, in
which whole sets are compared, so every reported link is exact.  Texts with the same
shingles count as copies: one of them stands for all.

A text shorter than a shingle is one shingle; a text without words has no links.
Null doc_ids are left out of the join: they have a class of their own, null, and no
links.  Rows that repeat a doc_id count as one document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterline.llm.components import connected
from meterline.llm.staging import stage
from meterline.llm.words import Words, mix, split_words, steps

#: Runs, and tokens of a path at most.  Two sets of similarity 0.8 part ways in one step with
#: probability 0.2; after three steps, 14 runs miss them with probability 5e-5.
RUNS = 14
DEPTH = 8
FIRST_DEPTH = 2
#: Sets compared in full in one bucket, and in one task of the exact comparison.
LEAF = 512
BLOCK = 512
#: Similarity estimated from RUNS * DEPTH tokens that still gets an exact comparison, below the threshold.
SLACK = 0.15


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Text and hash of each distinct shingle, ordered by text; a shorter text is one shingle."""
    first, hashes = words.windows(size)
    doc = words.doc[first]
    counts = words.counts()
    for k in range(1, size):
        if (counts == k).any():
            start, own = words.windows(k)
            short = counts[words.doc[start]] == k
            doc, hashes = np.append(doc, words.doc[start][short]), np.append(hashes, own[short])
    order = np.lexsort((hashes, doc))
    doc, hashes = doc[order], hashes[order]
    new = np.ones(len(doc), bool)
    new[1:] = (doc[1:] != doc[:-1]) | (hashes[1:] != hashes[:-1])
    return doc[new], hashes[new]


_ORDERS = mix(np.arange(1, RUNS * DEPTH + 1, dtype=np.uint64)) | np.uint64(1)


def sketches(documents: DataFrame, size: int) -> DataFrame:
    """Per document with words: two sums that identify its set, and the first token of its set in each random order."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in steps(batches):
            doc, hashes = shingles(split_words(batch.column("text")), size)
            if not len(doc):
                continue
            start = np.flatnonzero(np.diff(doc, prepend=-1))
            sums = [np.add.reduceat(x, start).view(np.int64) for x in (hashes, mix(hashes))]
            tokens = np.stack([(np.minimum.reduceat(hashes * a, start) >> np.uint64(32)).astype("<u4") for a in _ORDERS], 1)
            ids = batch.column("doc_id").take(pa.array(doc[start]))
            yield pa.record_batch([ids, pa.array(sums[0]), pa.array(sums[1]), pa.array([x.tobytes() for x in tokens], pa.binary())], ["doc_id", "set1", "set2", "tokens"])

    return documents.select("doc_id", "text").filter("doc_id IS NOT NULL").mapInArrow(sketch, "doc_id long, set1 long, set2 long, tokens binary")


def _paths(depth: int):
    """Rows of the next level: each set's node in each run, from its first ``depth`` tokens there."""

    def paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                tokens = np.frombuffer(b"".join(batch.column("tokens").to_pylist()), "<u4").reshape(-1, RUNS, DEPTH)
                node = np.arange(1, RUNS + 1, dtype=np.uint64)[None, :] * np.uint64(0x9E3779B97F4A7C15)
                for level in range(depth):
                    node = mix(node + tokens[:, :, level])
                ids = np.repeat(batch.column("id").to_numpy(), RUNS)
                run = np.tile(np.arange(RUNS, dtype=np.int32), batch.num_rows)
                yield pa.record_batch([pa.array(ids), pa.array(run), pa.array(np.broadcast_to(node, (batch.num_rows, RUNS)).reshape(-1).view(np.int64))], ["id", "run", "node"])

    return paths


def leaves(sets: DataFrame) -> DataFrame:
    """id and node of all small buckets of two sets or more; at the last level, large ones are cut into blocks.

    Sets that still share all tokens of a path at the last level are nearly equal;
    each block also holds the bucket's first sets, which keep its blocks connected.
    """
    found = None
    open_rows = None
    for depth in range(FIRST_DEPTH, DEPTH + 1):
        rows = sets.select("id", "tokens").mapInArrow(_paths(depth), "id long, run int, node long")
        if open_rows is not None:
            rows = rows.join(open_rows, ["id", "run"], "left_semi")
        rows = stage(rows, f"paths-{depth}")
        sizes = rows.groupBy("node").agg(F.count("*").alias("sets"), F.min("id").alias("first")).filter("sets > 1")
        placed = rows.join(sizes, "node")
        small = placed.filter(F.col("sets") <= LEAF).select("id", "node")
        found = small if found is None else found.union(small)
        open_rows = stage(placed.filter(F.col("sets") > LEAF).select("id", "run", "node", "sets", "first"), f"open-{depth}")
        if open_rows.isEmpty():
            return found
        last = open_rows
        open_rows = open_rows.select("id", "run")
    blocks = F.ceil(F.col("sets") / (LEAF / 2))
    spread = last.withColumn("block", F.pmod(F.xxhash64("id", "run"), blocks))
    firsts = last.select("node", "first", blocks.alias("blocks")).distinct().select(F.col("first").alias("id"), "node", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("block"))
    return found.union(spread.select("id", "node", "block").union(firsts.select("id", "node", "block")).distinct().select("id", F.xxhash64("node", "block")))


def _roots(near: np.ndarray) -> np.ndarray:
    """Per row of a symmetric matrix, the first row of its connected component."""
    root = np.arange(len(near))
    while True:
        low = np.minimum(root, np.where(near, root[None, :], len(near)).min(1))
        low = low[low]
        if (low == root).all():
            return root
        root = low


def _candidates(threshold: float):
    """Link the sets of each bucket whose sketches agree often enough."""

    def compare(key: tuple, table: pa.Table) -> pa.Table:
        nodes = table.column("node").to_numpy()
        order = np.argsort(nodes, kind="stable")
        ids = table.column("id").to_numpy()[order]
        tokens = np.frombuffer(b"".join(table.column("tokens").to_pylist()), "<u4").reshape(-1, RUNS * DEPTH)[order]
        bounds = np.append(np.flatnonzero(np.diff(nodes[order], prepend=nodes.min() - 1 if len(nodes) else 0)), len(nodes))
        a, b = [], []
        for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
            own = tokens[start:end]
            if end - start == 2:
                if (own[0] == own[1]).mean() >= threshold:
                    a.append(ids[start : start + 1])
                    b.append(ids[start + 1 : end])
                continue
            near = np.empty((end - start, end - start), bool)
            for i in range(end - start):
                near[i] = (own == own[i]).mean(1) >= threshold
            root = _roots(near)
            linked = np.flatnonzero(root != np.arange(len(root)))
            a.append(ids[start:end][linked])
            b.append(ids[start:end][root[linked]])
        join = lambda x: pa.array(np.concatenate(x) if x else [], pa.int64())
        return pa.table({"a": join(a), "b": join(b)})

    return compare


def _shingle_sets(size: int):
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in steps(batches):
            doc, hashes = shingles(split_words(batch.column("text")), size)
            bounds = np.searchsorted(doc, np.arange(batch.num_rows + 1))
            blobs = [hashes[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
            yield pa.record_batch([*(batch.column(k) for k in ("id", "copies", "grp", "members")), pa.array(blobs, pa.binary())], ["id", "copies", "grp", "members", "shingles"])

    return sets


def similar(left: list[np.ndarray], right: list[np.ndarray], threshold: float) -> np.ndarray:
    """Which pairs of sets have a Jaccard similarity of at least ``threshold``; exact."""
    sizes = [np.array([len(x) for x in side]) for side in (left, right)]
    both = np.concatenate([*left, *right])
    token, number, count = np.unique(both, return_inverse=True, return_counts=True)
    column = (np.cumsum(count > 1) - 1)[number]
    used = (count > 1)[number]
    row = np.repeat(np.arange(len(left) + len(right)), np.concatenate(sizes))
    row, column = row[used], column[used]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    shared = np.zeros((len(left), len(right)), np.float32)
    width = 8192
    cuts = np.searchsorted(column, np.arange(0, (column[-1] if len(column) else 0) + width + 1, width))
    for k, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)):
        if a < b:
            marks = np.zeros((len(left) + len(right), width), np.float32)
            marks[row[a:b], column[a:b] - k * width] = 1
            shared += marks[: len(left)] @ marks[len(left) :].T
    union = sizes[0][:, None] + sizes[1][None, :] - shared
    return shared >= threshold * union - 1e-6


def _links(threshold: float):
    """Exact links within each group of a task: per set, the documents it links to, and a set of its component."""

    def compare(key: tuple, table: pa.Table) -> pa.Table:
        groups = table.column("pair").to_numpy()
        order = np.argsort(groups, kind="stable")
        table, groups = table.take(pa.array(order)), groups[order]
        ids, copies, side = (table.column(k).to_numpy() for k in ("id", "copies", "side"))
        blobs = table.column("shingles")
        bounds = np.append(np.flatnonzero(np.concatenate([[True], groups[1:] != groups[:-1]])), len(groups))
        links, root = np.zeros(len(ids), np.int64), ids.copy()
        for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
            sets = [np.frombuffer(x, np.uint64) for x in blobs.slice(start, end - start).to_pylist()]
            own = side[start:end]
            near = np.zeros((end - start, end - start), bool)
            if (own == 2).all():  # a block with itself
                near = similar(sets, sets, threshold)
                np.fill_diagonal(near, False)
            else:
                left, right = np.flatnonzero(own == 0), np.flatnonzero(own == 1)
                if len(left) and len(right):
                    near[np.ix_(left, right)] = similar([sets[i] for i in left], [sets[i] for i in right], threshold)
                    near |= near.T
            links[start:end] = near @ copies[start:end]
            root[start:end] = ids[start:end][_roots(near)]
        return pa.table({"id": ids, "links": links, "root": root})

    return compare


def join_similar(documents: DataFrame, threshold: float = 0.8, size: int = 5) -> DataFrame:
    """Per document: doc_id; class_id, the smallest doc_id that it is linked to, also through others; and n_links.

    ``n_links`` counts the other documents whose similarity to this one is at least
    ``threshold``, copies included.
    """
    spark = documents.sparkSession
    sketched = stage(sketches(documents, size), "sketches")
    # Sets with equal sums are equal; the smallest doc_id stands for them.
    sets = stage(sketched.groupBy("set1", "set2").agg(F.min("doc_id").alias("id"), F.countDistinct("doc_id").alias("copies"), F.first("tokens").alias("tokens")), "sets")
    together = leaves(sets).join(sets.select("id", "tokens"), "id")
    bins = 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    near = together.withColumn("bin", F.pmod("node", F.lit(bins))).groupBy("bin").applyInArrow(_candidates(threshold - SLACK), "a long, b long")
    groups = stage(connected(near), "similar-groups")

    members = groups.groupBy("root").agg(F.count("*").alias("members"))
    grouped = groups.join(members, "root").join(sets.select("id", "copies"), F.col("node") == F.col("id")).select("id", "copies", F.col("root").alias("grp"), "members")
    texts = documents.select("doc_id", "text").join(grouped, F.col("doc_id") == F.col("id")).select("id", "copies", "grp", "members", "text")
    whole = texts.mapInArrow(_shingle_sets(size), "id long, copies long, grp long, members long, shingles binary")
    # A group of several blocks is compared block by block; each pair of blocks is a task's work.
    blocks = F.ceil(F.col("members") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    dealt = whole.withColumn("blocks", blocks).withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    pair = F.xxhash64("grp", F.least("own", "other"), F.greatest("own", "other"))
    side = F.when(F.col("own") == F.col("other"), 2).when(F.col("own") < F.col("other"), 0).otherwise(1)
    tasks = dealt.select("id", "copies", "shingles", pair.alias("pair"), side.alias("side"), F.when(F.col("blocks") > 1, pair).otherwise(F.pmod("grp", F.lit(bins))).alias("task"))
    linked = stage(tasks.groupBy("task").applyInArrow(_links(threshold), "id long, links long, root long"), "similar-links")

    classes = connected(linked.select(F.col("id").alias("a"), F.col("root").alias("b")))
    counts = linked.groupBy("id").agg(F.sum("links").alias("links")).withColumnRenamed("id", "_id")
    result = sets.select("set1", "set2", "id", "copies").join(counts, F.col("id") == F.col("_id"), "left").join(classes, F.col("id") == F.col("node"), "left")
    by_set = result.select("set1", "set2", F.coalesce("root", "id").alias("class_id"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    found = sketched.select("doc_id", "set1", "set2").dropDuplicates(["doc_id"]).join(by_set, ["set1", "set2"]).select(F.col("doc_id").alias("_doc"), "class_id", "n_links")
    rows = documents.select("doc_id").join(found, F.col("doc_id") == F.col("_doc"), "left")
    return rows.select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"))


def keep_one(documents: DataFrame, threshold: float = 0.8, size: int = 5) -> DataFrame:
    """The documents without those that a class of similar ones holds besides its smallest doc_id; null comes last.

    Documents that share a doc_id or have none are told apart by their texts; rows that
    agree in both are one document and stay or go together.
    """
    key = F.xxhash64("doc_id", "text")
    linked = join_similar(documents.select(key.alias("doc_id"), "text"), threshold, size).filter("n_links > 0").select(F.col("doc_id").alias("key"), "class_id").distinct()
    members = stage(linked.join(documents.select(key.alias("key"), "doc_id").distinct(), "key"), "similar-members")
    kept = members.groupBy("class_id").agg(F.min(F.struct(F.isnull("doc_id").alias("none"), "doc_id", "key")).alias("kept")).select("kept.key")
    gone = members.select("key").join(kept, "key", "left_anti").withColumnRenamed("key", "_key")
    return documents.join(gone, key == F.col("_key"), "left_anti")


__all__ = ["join_similar", "keep_one", "leaves", "shingles", "similar", "sketches"]
