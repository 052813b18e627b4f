"""Pack tokenized documents into fixed-length training sequences, best fit decreasing.

A document longer than a sequence is first cut into full windows.  What is left of
each document goes, longest first, into the open sequence with the least room that
still holds it.  A segment tree over the room left finds that sequence.

Documents may come in an order to train in.  Then sequences ascend with it: batches of
documents follow each other, and within a batch the sequences are numbered by their
first documents.

A null or empty text is a document of its end token alone.  Rows that repeat a
document are packed as often as they occur.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame

from meterline.llm.tokens import ENCODE_BYTES, encoder, frugal, with_end
from meterline.llm.words import steps

#: Tokens packed together by one task; a task packs its documents in such batches.
BATCH_TOKENS = 3_000_000
PIECES = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


class OpenSequences:
    """Open sequences by the room left in them, under a segment tree of counts."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.base = 1 << capacity.bit_length()
        self.count = [0] * (2 * self.base)
        self.open: list[list[int]] = [[] for _ in range(capacity + 1)]

    def _add(self, room: int, change: int) -> None:
        at = self.base + room
        while at:
            self.count[at] += change
            at >>= 1

    def put(self, sequence: int, room: int) -> None:
        self.open[room].append(sequence)
        self._add(room, 1)

    def tightest(self, length: int) -> tuple[int, int] | None:
        """Take out the sequence with the least room of at least ``length``: its number and its room."""
        at = self.base + length
        while not self.count[at]:
            while at & 1:  # no sibling to the right
                at >>= 1
            if not at:
                return None
            at += 1
        while at < self.base:
            at = 2 * at if self.count[2 * at] else 2 * at + 1
        room = at - self.base
        self._add(room, -1)
        return self.open[room].pop(), room


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence and offset of each piece; pieces hold at most ``capacity`` tokens."""
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    rooms, opened = OpenSequences(capacity), 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        found = rooms.tightest(length)
        if found is None:
            found = (opened, capacity)
            opened += 1
        sequence[i], offset[i] = found[0], capacity - found[1]
        if found[1] > length:
            rooms.put(found[0], found[1] - length)
    return sequence, offset


def pack_documents(documents: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 1, order: Column | None = None) -> DataFrame:
    """One row per piece of a document: where it starts there, its ids (little-endian, 32 bits each), its sequence and its place in it.

    ``order`` is the training order of the documents; without it they are packed as they lie.
    """

    def packed(ids: list[np.ndarray], doc_ids: list, sizes: list[np.ndarray], first: int) -> tuple[pa.RecordBatch, int]:
        flat, tokens = np.concatenate(ids), np.concatenate(sizes)
        pieces = -(-tokens // capacity)
        doc = np.repeat(np.arange(len(tokens)), pieces)
        start = (np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * capacity
        length = np.minimum(capacity, tokens[doc] - start)
        sequence, offset = best_fit(length, capacity)
        _, met = np.unique(sequence, return_index=True)
        sequence = np.argsort(np.argsort(met))[sequence]
        bounds = np.concatenate([[0], np.cumsum(length)]) * 4
        blob = pa.Array.from_buffers(pa.large_binary(), len(doc), [None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(flat)])
        columns = [pa.chunked_array(doc_ids).combine_chunks().cast(pa.int64()).take(pa.array(doc)), start, length, tokens[doc], sequence + first, offset, blob.cast(pa.binary())]
        names = [x.split()[0] for x in PIECES.split(", ")]
        return pa.record_batch([x if isinstance(x, pa.Array) else pa.array(x, pa.int64()) for x in columns], names), first + int(sequence.max()) + 1

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer).encode
        first, held = TaskContext.get().partitionId() << 40, 0
        ids, doc_ids, sizes = [], [], []
        for batch in steps(batches, limit=ENCODE_BYTES):
            flat, lengths = with_end(*encode(batch.column("text")), end_id)
            ids.append(flat)
            sizes.append(lengths)
            doc_ids.append(batch.column("doc_id"))
            held += len(flat)
            if held >= BATCH_TOKENS:
                out, first = packed(ids, doc_ids, sizes, first)
                yield out
                ids, doc_ids, sizes, held = [], [], [], 0
        if sizes:
            yield packed(ids, doc_ids, sizes, first)[0]

    if order is None:
        return documents.select("doc_id", "text").mapInArrow(frugal(pack), PIECES)
    parts = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = documents.select("doc_id", "text", order.alias("_order")).repartitionByRange(parts, "_order").sortWithinPartitions("_order")
    return ordered.select("doc_id", "text").mapInArrow(frugal(pack), PIECES)


__all__ = ["BATCH_TOKENS", "OpenSequences", "best_fit", "pack_documents"]
