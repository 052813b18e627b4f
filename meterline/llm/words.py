"""Words of many texts at once, as NumPy arrays over their UTF-8 bytes.

A word is a run of bytes other than ASCII white space.  Word and window hashes
are 64 bits wide and depend on content alone, so they agree between tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

#: The same words as a regular expression, for Spark SQL functions.
WORD = r"[^\x20\x09-\x0D]+"
#: Bytes of text hashed in one step; a longer text is a step of its own.
STEP_BYTES = 2 << 20

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BASE = 0x9E3779B97F4A7C15
_WRAP = (1 << 64) - 1


def mix(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values so that every output bit depends on every input bit."""
    x = x ^ (x >> np.uint64(31))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(29))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(32))


_BYTE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


@lru_cache(maxsize=2)
def _powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base and of its inverse modulo 2^64."""
    up = np.full(count, _BASE, np.uint64)
    down = np.full(count, pow(_BASE, -1, 1 << 64), np.uint64)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def span_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A hash of the bytes of each span [start, end) of ``data``."""
    if not len(start):
        return np.zeros(0, np.uint64)
    up, down = _powers(max(STEP_BYTES, 1 << int(len(data)).bit_length()))
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE[data] * up[: len(data)], out=total[1:])
    return mix((total[end] - total[start]) * down[start])


@dataclass
class Words:
    """The words of some texts: ``doc`` is the index of a word's text."""

    data: np.ndarray  #: bytes of all texts, end to end
    offsets: np.ndarray  #: where each text starts in ``data``, and the end
    start: np.ndarray
    end: np.ndarray
    doc: np.ndarray
    hash: np.ndarray

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """First word and hash of every run of ``size`` words within one text."""
        n = len(self.doc) - size + 1
        if n <= 0:
            return np.zeros(0, np.int64), np.zeros(0, np.uint64)
        rolled = self.hash[:n].copy()
        for k in range(1, size):
            rolled *= np.uint64(_BASE)
            rolled += self.hash[k : k + n]
        first = np.flatnonzero(self.doc[:n] == self.doc[size - 1 :])
        return first, mix(rolled[first])

    def counts(self) -> np.ndarray:
        """Words in each text."""
        return np.bincount(self.doc, minlength=len(self.offsets) - 1)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string array and the offsets of its texts; null counts as empty."""
    texts = texts.cast(pa.large_string())
    if texts.null_count:
        texts = texts.fill_null("")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def split_words(texts: pa.Array) -> Words:
    data, offsets = text_bytes(texts)
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~_SPACE[data]
    first = np.zeros(len(data) + 1, bool)  # a text's first byte starts a word even after a word
    first[offsets] = True
    start = np.flatnonzero(inside[1:] & (~inside[:-1] | first))
    end = np.flatnonzero(inside[:-1] & (~inside[1:] | first))
    doc = np.searchsorted(offsets, start, side="right") - 1
    return Words(data, offsets, start, end, doc, span_hashes(data, start, end))


def steps(batches: Iterator[pa.RecordBatch], column: str = "text", limit: int = STEP_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each piece holds about ``limit`` bytes of text, and one row at least."""
    for batch in batches:
        if not batch.num_rows:
            continue
        _, offsets = text_bytes(batch.column(column))
        at = 0
        while at < batch.num_rows:
            to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + limit, side="right")) - 1)
            yield batch.slice(at, to - at)
            at = to


__all__ = ["STEP_BYTES", "WORD", "Words", "mix", "span_hashes", "split_words", "steps", "text_bytes"]
