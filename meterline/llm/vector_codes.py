"""Compress vectors to one byte for each of their parts (product quantisation), by exact k-means over metric trees.

Vectors become integers and are cut into equal parts.  Each part position has a codebook,
and a vector is stored as the number of the nearest entry for each of its parts.

Assigning parts one by one would measure every part against every entry in every round.
Instead, the parts at one position of a block of vectors are put into a tree of balls once: points far
from each other become anchors, which take the points nearest to them; anchors are joined
into larger balls upwards and split into smaller ones downwards.  Each ball keeps the sum and the count
of its points.  A ball inherits the entries that may be nearest to any of its points from the ball
around it and strikes out those that no longer can; once one entry is left, the ball's sum and count
go to that entry whole.  Results are those of comparing everything, to the last digit.

Vectors that are null, empty, or hold null or non-finite components are left out, and so are those
whose length is not the one most of the first vectors have.  Rows that repeat a
vec_id count on their own.  With fewer vectors than entries, codebooks are shorter.
Components must stay below 65,536 for sums of squares to be exact.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterline.llm.staging import stage

#: Points in a ball that is not split further.
LEAF = 24
STORED = ("points", "order", "links", "balls", "sums")
PART = f"struct<{', '.join(f'{name}: binary' for name in STORED)}>"


def _anchors(points: np.ndarray) -> list[np.ndarray]:
    """Split points among about as many anchors as each gets points; each new anchor is the point farthest from its own."""
    owner, pivots = np.zeros(len(points), np.int64), [0]
    away = np.sqrt(((points - points[0]) ** 2).sum(1))
    while len(pivots) ** 2 < len(points):
        far = int(away.argmax())
        if not away[far]:
            break
        # A point less than half as far from its anchor as the new one is stays where it is.
        reach = np.sqrt(((points[pivots] - points[far]) ** 2).sum(1))
        near = np.flatnonzero(away > reach[owner] / 2)
        new = np.sqrt(((points[near] - points[far]) ** 2).sum(1))
        closer = new < away[near]
        owner[near[closer]], away[near[closer]] = len(pivots), new[closer]
        pivots.append(far)
    order = np.argsort(owner, kind="stable")
    return np.split(order, np.flatnonzero(np.diff(owner[order])) + 1)


def _join(points: np.ndarray, groups: list[np.ndarray]) -> tuple:
    """Join groups in pairs, those first whose common ball is smallest; returns nested pairs of group numbers."""
    centers = np.array([points[g].mean(0) for g in groups])
    radii = np.array([np.sqrt(((points[g] - c) ** 2).sum(1)).max() for g, c in zip(groups, centers, strict=True)])
    around = lambda i: np.maximum((np.sqrt(((centers - centers[i]) ** 2).sum(1)) + radii + radii[i]) / 2, np.maximum(radii, radii[i]))
    size = np.array([around(i) for i in range(len(groups))])
    np.fill_diagonal(size, np.inf)
    trees: list = list(range(len(groups)))
    weight = np.array([len(g) for g in groups], float)
    for _ in range(len(groups) - 1):
        a, b = divmod(int(size.argmin()), len(groups))
        trees[a] = (trees[a], trees[b])
        radii[a] = size[a, b]
        centers[a] = (centers[a] * weight[a] + centers[b] * weight[b]) / (weight[a] + weight[b])
        weight[a] += weight[b]
        size[b], size[:, b], radii[b] = np.inf, np.inf, np.inf
        size[a] = size[:, a] = around(a)
        size[a, a] = np.inf
    return trees[a]


@dataclass
class BallTree:
    """``points`` in tree order; ``order`` tells where each came from.

    Per ball: ``links`` holds the start and end of its points and its two halves (-1 for none),
    ``balls`` its centre and radius, ``sums`` the sum of its points.  The last ball holds all points.
    """

    points: np.ndarray
    order: np.ndarray
    links: np.ndarray
    balls: np.ndarray
    sums: np.ndarray

    @classmethod
    def build(cls, points: np.ndarray) -> BallTree:
        order, links = [], []
        exact = points.astype(np.float64)

        def grow(members: np.ndarray) -> int:
            groups = _anchors(exact[members]) if len(members) > LEAF else []
            if len(groups) > 1:
                return connect(_join(exact[members], groups), [members[g] for g in groups])
            start = links[-1][1] if links else 0
            order.append(members)
            links.append((start, start + len(members), -1, -1))
            return len(links) - 1

        def connect(tree: tuple | int, groups: list[np.ndarray]) -> int:
            if not isinstance(tree, tuple):
                return grow(groups[tree])
            left, right = connect(tree[0], groups), connect(tree[1], groups)
            links.append((links[left][0], links[right][1], left, right))
            return len(links) - 1

        grow(np.arange(len(points)))
        placed, table = np.concatenate(order), np.array(links, np.int32)
        points = points[placed]
        running = np.concatenate([np.zeros((1, points.shape[1]), np.int64), np.cumsum(points, 0)])
        sums = running[table[:, 1]] - running[table[:, 0]]
        centers = sums / (table[:, 1] - table[:, 0])[:, None]
        radii = [np.sqrt(((points[a:b] - c) ** 2).sum(1).max()) for (a, b), c in zip(table[:, :2].tolist(), centers, strict=True)]
        return cls(points, placed.astype(np.int32), table, np.column_stack([centers, radii]), sums)

    def stored(self) -> dict[str, bytes]:
        return {name: getattr(self, name).tobytes() for name in STORED}

    @classmethod
    def read(cls, row: dict[str, bytes]) -> BallTree:
        order, links = np.frombuffer(row["order"], np.int32), np.frombuffer(row["links"], np.int32).reshape(-1, 4)
        shaped = lambda name, kind, rows: np.frombuffer(row[name], kind).reshape(rows, -1)
        return cls(shaped("points", np.int64, len(order)), order, links, shaped("balls", np.float64, len(links)), shaped("sums", np.int64, len(links)))

    def owners(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Balls that one entry owns whole and their entries; then the other points and theirs.  Of equally near entries, the first owns."""
        apart = np.sqrt(((entries[:, None] - entries) ** 2).sum(-1))
        _, first = np.unique(entries, axis=0, return_index=True)
        may = np.zeros((1, len(entries)), bool)
        may[0, first] = True
        balls = np.array([len(self.links) - 1])
        owned, owner, loose, choice = [], [], [], []
        while len(balls):
            center, radius = self.balls[balls, :-1], self.balls[balls, -1]
            away = np.where(may, ((center[:, None] - entries) ** 2).sum(-1), np.inf)
            best = away.argmin(1)
            least = away[np.arange(len(balls)), best]
            # The difference between two squared distances changes steadily across a ball, so its ends tell.
            slack = least[:, None] - away + 2 * radius[:, None] * apart[best]
            may = may & (slack >= -1e-6 * (1 + least[:, None]))
            whole = may.sum(1) == 1
            owned.append(balls[whole])
            owner.append(best[whole])
            leaf = ~whole & (self.links[balls, 2] < 0)
            loose.append(balls[leaf])
            choice.append(may[leaf])
            inner = ~whole & ~leaf
            balls, may = self.links[balls[inner], 2:].T.ravel(), np.concatenate([may[inner], may[inner]])
        start, end = self.links[np.concatenate(loose), :2].T
        size = end - start
        at = np.repeat(start - np.cumsum(size) + size, size) + np.arange(int(size.sum()))
        away = ((self.points[at][:, None] - entries) ** 2).sum(-1)
        near = np.where(np.repeat(np.concatenate(choice), size, 0), away, np.iinfo(np.int64).max).argmin(1)
        return np.concatenate(owned), np.concatenate(owner), at, near

    def totals(self, entries: np.ndarray) -> np.ndarray:
        """Per entry: the sum of the points nearest to it, and their count."""
        balls, owner, at, near = self.owners(entries)
        out = np.zeros((len(entries), entries.shape[1] + 1), np.int64)
        np.add.at(out, owner, np.column_stack([self.sums[balls], self.links[balls, 1] - self.links[balls, 0]]))
        np.add.at(out, near, np.column_stack([self.points[at], np.ones(len(at), np.int64)]))
        return out

    def nearest(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each point's nearest entry and its squared distance, in the points' first order."""
        balls, owner, at, near = self.owners(entries)
        code = np.zeros(len(self.order), np.int64)
        for (start, end), entry in zip(self.links[balls, :2].tolist(), owner.tolist(), strict=True):
            code[start:end] = entry
        code[at] = near
        back = np.argsort(self.order)
        return code[back], ((self.points - entries[code]) ** 2).sum(1)[back]


def _integers(vectors: pa.Array, scale: int) -> np.ndarray:
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.floor(flat * scale).astype(np.int64).reshape(len(vectors), -1)


def compress_vectors(vectors: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2, scale: int = 256) -> tuple[DataFrame, np.ndarray]:
    """Per vector: vec_id, label, ``code`` (a byte for each part) and its squared ``error``; and the codebooks.

    ``vectors`` has vec_id, embedding and label.  A component x becomes floor(scale * x).  Codebooks begin
    with the vectors of the smallest ids; after each round an entry is the mean of its
    parts, rounded down, and one without parts stays.  Codebooks have the shape (parts, entries, components).
    """
    if entries > 256:
        raise ValueError("a code has one byte for each part, so a codebook has at most 256 entries")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    kept = vectors.select("vec_id", "label", "embedding").filter((F.size("embedding") > 0) & finite)
    first = [r["embedding"] for r in kept.orderBy(F.asc_nulls_last("vec_id"), "embedding").limit(entries).collect()]
    length = Counter(map(len, first)).most_common(1)[0][0] if first else parts
    if length % parts:
        raise ValueError(f"vectors of {length} components cannot be cut into {parts} equal parts")
    start = np.floor(np.array([v for v in first if len(v) == length], np.float64).reshape(-1, length) * scale).astype(np.int64)
    books = start.reshape(len(start), parts, length // parts).transpose(1, 0, 2)

    def plant(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            split = _integers(batch.column("embedding"), scale).reshape(batch.num_rows, parts, length // parts)
            trees = [BallTree.build(split[:, p]).stored() for p in range(parts)]
            members = pa.StructArray.from_arrays([batch.column("vec_id"), batch.column("label")], ["vec_id", "label"])
            whole = pa.ListArray.from_arrays(pa.array([0, batch.num_rows], pa.int32()), members)
            kind = pa.list_(pa.struct([(name, pa.binary()) for name in STORED]))
            yield pa.record_batch([whole, pa.array([trees], kind)], ["members", "parts"])

    def sum_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((*books.shape[:2], books.shape[2] + 1), np.int64)
        for batch in batches:
            for trees in batch.column("parts").to_pylist():
                total += np.stack([BallTree.read(t).totals(book) for t, book in zip(trees, books, strict=True)])
        yield pa.record_batch([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["place", "total"])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for members, trees in zip(batch.column("members"), batch.column("parts").to_pylist(), strict=True):
                code, error = zip(*(BallTree.read(t).nearest(book) for t, book in zip(trees, books, strict=True)), strict=True)
                blob = np.stack(code, 1).astype(np.uint8).tobytes()
                codes = pa.array([blob[i : i + parts] for i in range(0, len(blob), parts)], pa.binary())
                yield pa.record_batch([*members.values.flatten(), codes, pa.array(np.sum(error, 0))], ["vec_id", "label", "code", "error"])

    kinds = {f.name: f.dataType.simpleString() for f in kept.schema}
    same = kept.filter(F.size("embedding") == length)
    planted = stage(same.mapInArrow(plant, f"members array<struct<vec_id: {kinds['vec_id']}, label: {kinds['label']}>>, parts array<{PART}>"), "vector-trees")
    for _ in range(rounds if first else 0):
        summed = planted.select("parts").mapInArrow(sum_up, "place long, total long").groupBy("place").agg(F.sum("total").alias("total")).orderBy("place").collect()
        if summed:
            total = np.array([r["total"] for r in summed], np.int64).reshape(*books.shape[:2], -1)
            count = total[..., -1:]
            books = np.where(count > 0, total[..., :-1] // np.maximum(count, 1), books)
    return planted.mapInArrow(encode, f"vec_id {kinds['vec_id']}, label {kinds['label']}, code binary, error long"), books


def restore(code: bytes, codebooks: np.ndarray, scale: int = 256) -> np.ndarray:
    """The vector that a code stands for."""
    return np.concatenate([book[i] for i, book in zip(code, codebooks, strict=True)]) / scale


def code_digests(vectors: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2) -> DataFrame:
    """Codes in hexadecimal, errors by vector and by label, and a checksum of the codebooks."""
    coded, books = compress_vectors(vectors, parts, entries, rounds)
    coded = stage(coded, "vector-codes")
    by_label = coded.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    joined = coded.join(by_label, F.col("label").eqNullSafe(F.col("_label")))
    return joined.select("vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


__all__ = ["BallTree", "code_digests", "compress_vectors", "restore"]
