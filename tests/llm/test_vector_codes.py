"""Vector codes against k-means that compares everything."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest

from meterline.llm import vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int, extra string"


def plain(rows: list[tuple], parts: int, entries: int, rounds: int) -> tuple[dict, str]:
    kept = sorted(((i, v, label) for i, v, label, _ in rows if v and all(x is not None and np.isfinite(x) for x in v)), key=lambda r: r[0])
    points = np.floor(np.array([v for _, v, _ in kept], np.float32).astype(float) * 256).astype(int).reshape(len(kept), parts, -1)
    books, codes = points[:entries].copy(), None
    for step in range(rounds + 1):
        away = ((points[:, None] - books) ** 2).sum(-1)
        codes = away.argmin(1)
        for p in range(parts if step < rounds else 0):
            for e in range(len(books)):
                own = points[codes[:, p] == e, p]
                if len(own):
                    books[e, p] = [int(x) // len(own) for x in own.sum(0)]
    errors = away.min(1).sum(1)
    by_label: dict = {}
    for (_, _, label), error in zip(kept, errors.tolist(), strict=True):
        by_label[label] = by_label.get(label, 0) + error
    digest = hashlib.sha256(",".join(str(x) for p in range(parts) for b in books[:, p] for x in b).encode()).hexdigest()
    return {i: (bytes(c.tolist()).hex(), e, by_label[label]) for (i, _, label), c, e in zip(kept, codes, errors.tolist(), strict=True)}, digest


@pytest.mark.parametrize(("count", "size"), [(900, 32), (40, 16), (3, 32)])
def test_codes_match_plain_k_means(spark, count, size):
    """Clusters, copies, ties and odd vectors; ids run against the order of the rows."""
    pick = np.random.default_rng(count)
    middles = pick.normal(size=(12, size))
    vectors = (middles[pick.integers(0, 12, count)] + pick.normal(size=(count, size)) * 0.2).astype(np.float32)
    vectors[count // 2 : count * 3 // 4] = vectors[0]
    vectors[-count // 8 :] = np.round(vectors[-count // 8 :])
    rows = [(count - i, v.tolist(), None if i % 5 == 0 else i % 3, "x") for i, v in enumerate(vectors)]
    rows += [(-1, None, 1, "x"), (-2, [float("nan")] * size, 1, "x"), (-3, [None] * size, 1, "x"), (-4, [float("inf")] * size, 1, "x"), (-5, [], 1, "x")]
    want, digest = plain(rows, 8, 64, 2)
    found = vector_codes.code_digests(spark.createDataFrame(rows, SCHEMA).repartition(3), parts=8).collect()
    assert {r.vec_id: (r.code, r.error, r.label_error) for r in found} == want
    assert {r.codebooks_sha256 for r in found} == {digest}


def test_an_empty_table_has_no_codes(spark):
    assert vector_codes.code_digests(spark.createDataFrame([], SCHEMA)).count() == 0


def test_most_points_are_assigned_with_their_ball():
    pick = np.random.default_rng(1)
    points = np.floor((pick.normal(size=(20, 4))[pick.integers(0, 20, 5000)] + pick.normal(size=(5000, 4)) * 0.01) * 256).astype(np.int64)
    tree = vector_codes.BallTree.build(points)
    _, _, loose, _ = tree.owners(points[:64])
    entry, error = tree.nearest(points[:20])
    away = ((points[:, None] - points[:20]) ** 2).sum(-1)
    assert (entry == away.argmin(1)).all() and (error == away.min(1)).all() and len(loose) < 5000
