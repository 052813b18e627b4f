"""Remove passages that an earlier document already holds.

A passage is a window of words; a word goes if a window that covers it also starts
in a document with a smaller doc_id.  Comparing every window of a corpus is costly,
so anchors come first: short windows at positions, counted within their document,
that lie in a difference cover.  Any two equal passages, wherever they start, have
an anchor at the same distance from their starts.  Only passages around an anchor
that occurs again are compared.

Texts are dealt into groups of a few megabytes, which exchange hashes, each once
per group.  So a passage that a third of all documents share costs no more than
one entry per group.

A null or empty text has no words.  A null doc_id comes after all others; rows with
the same doc_id don't remove each other's words.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterline.llm.tokens import gather
from meterline.llm.words import Words, split_words, steps

#: Bytes of text in a group.
GROUP_BYTES = 8 << 20
#: Per period, positions of which two always differ by any given distance.
COVERS = {1: (0,), 3: (0, 1), 7: (0, 1, 3), 13: (0, 1, 3, 9), 21: (0, 1, 4, 14, 16), 31: (0, 1, 3, 8, 12, 18)}
HASHES = "part int, grp int, hashes binary, docs binary"


def cover_for(window: int) -> tuple[int, tuple[int, ...], int]:
    """Period, cover and anchor length for a window: anchors are at least half as long as the window."""
    period = max(p for p in COVERS if p == 1 or window - p + 1 >= (window + 1) // 2)
    return period, COVERS[period], window - period + 1


def _text_words(table: pa.Table) -> list[Words]:
    return [split_words(batch.column("text")) for batch in steps(iter(table.to_batches()))]


def _merged(parts: list[Words]) -> Words:
    """Hashes and texts of all words, numbered through; without bytes."""
    docs = np.cumsum([0] + [len(w.offsets) - 1 for w in parts])
    doc = np.concatenate([w.doc + at for w, at in zip(parts, docs, strict=False)]) if parts else np.zeros(0, np.int64)
    none = np.zeros(0, np.int64)
    return Words(none, np.zeros(docs[-1] + 1, np.int64), none, none, doc, np.concatenate([w.hash for w in parts]) if parts else np.zeros(0, np.uint64))


def _ids(table: pa.Table) -> np.ndarray:
    return table.column("doc_id").cast(pa.int64()).fill_null(np.iinfo(np.int64).max).to_numpy()


def _anchors(words: Words, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Word index and hash of every anchor."""
    period, cover, length = cover_for(window)
    first, hashes = words.windows(length)
    starts = np.searchsorted(words.doc, words.doc[first])
    at_cover = np.isin(np.arange(period), cover)[(first - starts) % period]
    return first[at_cover], hashes[at_cover]


def _split(hashes: np.ndarray, parts: int) -> np.ndarray:
    """The exchange part of each hash."""
    return ((hashes >> np.uint64(33)) % np.uint64(parts)).astype(np.int64)


def _rows(group: int, hashes: np.ndarray, docs: np.ndarray | None, parts: int) -> pa.Table:
    """Deal hashes, and their documents if given, to the parts that they belong to."""
    part = _split(hashes, parts)
    order = np.argsort(part, kind="stable")
    hashes, part = hashes[order], part[order]
    at = np.flatnonzero(np.diff(part, prepend=-1))
    ends = np.append(at, len(part))[1:]
    cut = lambda values: pa.array([values[a:b].tobytes() for a, b in zip(at, ends, strict=True)], pa.binary())
    none = pa.nulls(len(at), pa.binary())
    return pa.table({"part": pa.array(part[at], pa.int32()), "grp": pa.array(np.full(len(at), group), pa.int32()), "hashes": cut(hashes), "docs": none if docs is None else cut(docs[order])})


def _members(values: np.ndarray, ordered: np.ndarray) -> np.ndarray:
    """Which values are in a sorted array."""
    if not len(ordered):
        return np.zeros(len(values), bool)
    return ordered[np.minimum(np.searchsorted(ordered, values), len(ordered) - 1)] == values


def _flat(column: pa.ChunkedArray, kind: type) -> tuple[np.ndarray, np.ndarray]:
    values = [np.frombuffer(x, kind) for x in column.to_pylist()]
    return (np.concatenate(values) if values else np.zeros(0, kind)), np.array([len(x) for x in values], np.int64)


def join_words(words: Words, keep: np.ndarray) -> pa.Array:
    """The kept words of each text, joined by one space."""
    start, length, doc = words.start[keep], (words.end - words.start)[keep] + 1, words.doc[keep]
    out = gather(np.append(words.data, np.uint8(32)), start, length)
    ends = np.cumsum(length)
    out[ends - 1] = 32
    count = np.bincount(doc, weights=length, minlength=len(words.offsets) - 1).astype(np.int64)
    last = np.cumsum(count)[count > 0] - 1
    body = np.ones(len(out), bool)
    body[last] = False
    bounds = np.concatenate([[0], np.cumsum(np.maximum(count - 1, 0))]).astype(np.int64)
    return pa.Array.from_buffers(pa.large_string(), len(count), [None, pa.py_buffer(bounds), pa.py_buffer(out[body])]).cast(pa.string())


def remove_repeats(documents: DataFrame, window: int = 13) -> DataFrame:
    """Per document: doc_id, its words, how many were removed, and the kept words joined by one space."""
    size = documents.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    parts = size // GROUP_BYTES + 1
    _, _, anchor_words = cover_for(window)
    period = window - anchor_words + 1
    texts = documents.select("doc_id", "text", F.pmod(F.xxhash64("doc_id"), F.lit(parts)).cast("int").alias("grp"))

    def anchors(key: tuple, table: pa.Table) -> pa.Table:
        _, hashes = _anchors(_merged(_text_words(table)), window)
        low = np.unique(hashes >> np.uint64(16))  # 48 bits do to find what may occur again
        return _rows(key[0].as_py(), low << np.uint64(16), None, parts)

    def again(key: tuple, table: pa.Table) -> pa.Table:
        """Anchors of a part that more than one group holds, returned to these groups."""
        hashes, sizes = _flat(table.column("hashes"), np.uint64)
        ordered = np.sort(hashes)
        shared = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
        kept = _members(hashes, shared)
        ends = np.cumsum(sizes)
        own = [hashes[a:b][kept[a:b]] for a, b in zip(ends - sizes, ends, strict=True)]
        return pa.table({"part": table.column("part"), "grp": table.column("grp"), "hashes": pa.array([x.tobytes() for x in own], pa.binary()), "docs": pa.nulls(len(own), pa.binary())})

    def passages(key: tuple, table: pa.Table, found: pa.Table) -> pa.Table:
        """Windows around repeated anchors, with the first document of the group that holds each."""
        words = _merged(_text_words(table))
        at, hashes = _anchors(words, window)
        low = (hashes >> np.uint64(16)) << np.uint64(16)
        ordered = np.sort(low)
        shared = np.union1d(ordered[1:][ordered[1:] == ordered[:-1]], _flat(found.column("hashes"), np.uint64)[0])
        hits = np.zeros(len(words.doc) + 1, np.int64)
        hits[at[_members(low, shared)] + 1] = 1
        hits = np.cumsum(hits)
        first, hashes = words.windows(window)
        near = hits[first + period] > hits[first]
        hashes, docs = hashes[near], _ids(table)[words.doc[first[near]]]
        order = np.lexsort((docs, hashes))
        hashes, docs = hashes[order], docs[order]
        new = np.flatnonzero(np.concatenate([[True], hashes[1:] != hashes[:-1]])) if len(hashes) else np.zeros(0, np.int64)
        return _rows(key[0].as_py() if key[0] is not None else -1, hashes[new], docs[new], parts)

    def later(key: tuple, table: pa.Table) -> pa.Table:
        """Windows that a smaller document of another group holds, returned to each group."""
        hashes, sizes = _flat(table.column("hashes"), np.uint64)
        docs, _ = _flat(table.column("docs"), np.int64)
        order = np.lexsort((docs, hashes))
        new = np.flatnonzero(np.concatenate([[True], hashes[order][1:] != hashes[order][:-1]])) if len(hashes) else np.zeros(0, np.int64)
        earliest = np.zeros(len(hashes), np.int64)
        earliest[order] = np.repeat(docs[order][new], np.diff(np.append(new, len(hashes))))
        ends = np.cumsum(sizes)
        own = [np.sort(hashes[a:b][earliest[a:b] < docs[a:b]]) for a, b in zip(ends - sizes, ends, strict=True)]
        return pa.table({"part": table.column("part"), "grp": table.column("grp"), "hashes": pa.array([x.tobytes() for x in own], pa.binary()), "docs": pa.nulls(len(own), pa.binary())})

    def cut(key: tuple, table: pa.Table, found: pa.Table) -> pa.Table:
        pieces = _text_words(table)
        words, ids = _merged(pieces), _ids(table)
        first, hashes = words.windows(window)
        repeated = _members(hashes, np.sort(_flat(found.column("hashes"), np.uint64)[0]))
        # Within the group, the first document in order of doc_id keeps a window.
        ordered = np.sort(hashes)
        inner = np.flatnonzero(_members(hashes, np.unique(ordered[1:][ordered[1:] == ordered[:-1]])))
        docs = ids[words.doc[first[inner]]]
        order = np.lexsort((docs, hashes[inner]))
        new = np.flatnonzero(np.concatenate([[True], np.diff(hashes[inner][order]) != 0])) if len(inner) else np.zeros(0, np.int64)
        earliest = np.repeat(docs[order][new], np.diff(np.append(new, len(inner))))
        repeated[inner[order[earliest < docs[order]]]] = True
        change = np.zeros(len(words.doc) + 1, np.int64)
        np.add.at(change, first[repeated], 1)
        np.add.at(change, first[repeated] + window, -1)
        keep = np.cumsum(change)[:-1] == 0
        out, at = [], 0
        for piece in pieces:
            own = keep[at : at + len(piece.doc)]
            at += len(piece.doc)
            total = piece.counts()
            out.append((total, total - np.bincount(piece.doc[own], minlength=len(total)), join_words(piece, own)))
        numbers = [pa.array(np.concatenate([x[k] for x in out]) if out else [], pa.int64()) for k in (0, 1)]
        kept = pa.chunked_array([x[2] for x in out], pa.string())
        return pa.table({"doc_id": table.column("doc_id").cast(pa.int64()), "n_words": numbers[0], "n_removed": numbers[1], "kept": kept})

    by_group = texts.groupBy("grp")
    shared = by_group.applyInArrow(anchors, HASHES).groupBy("part").applyInArrow(again, HASHES)
    windows = by_group.cogroup(shared.groupBy("grp")).applyInArrow(passages, HASHES)
    repeated = windows.groupBy("part").applyInArrow(later, HASHES)
    return by_group.cogroup(repeated.groupBy("grp")).applyInArrow(cut, "doc_id long, n_words long, n_removed long, kept string")


__all__ = ["COVERS", "GROUP_BYTES", "cover_for", "join_words", "remove_repeats"]
