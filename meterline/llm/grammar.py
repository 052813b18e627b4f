"""Re-Pair grammar compression of token ids, with access to single documents.

Again and again, frequent pairs of neighbouring symbols are replaced by new
symbols, each with a rule that names its pair.  Pairs never reach across a
document's end, so a document is a run of symbols and decodes on its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from meterline.llm.tokens import gather

#: A pair must occur this often in a shard to get a rule; a rule costs as much as it saves in three places.
LEAST_PAIRS = 8


@dataclass
class Grammar:
    """``rules[i]`` is the pair of symbol ``first_rule + i``; ``symbols`` holds all documents end to end."""

    first_rule: int
    rules: np.ndarray  #: shape (rules, 2)
    symbols: np.ndarray
    documents: np.ndarray  #: where each document starts in ``symbols``, and the end

    def expansion_lengths(self) -> np.ndarray:
        """Ids that each rule's symbol stands for."""
        length = np.ones(self.first_rule + len(self.rules), np.int64)
        for i, to in _layers(self.first_rule, self.rules):
            length[self.first_rule + i : self.first_rule + to] = length[self.rules[i:to]].sum(1)
        return length[self.first_rule :]


def _layers(first_rule: int, rules: np.ndarray) -> Iterator[tuple[int, int]]:
    """Runs of rules that name only symbols from before their run, so that each run can be worked out at once."""
    latest = np.maximum.accumulate(rules.max(1).astype(np.int64)) if len(rules) else np.zeros(0, np.int64)
    at = 0
    while at < len(rules):
        to = int(np.searchsorted(latest, first_rule + at))
        yield at, to
        at = to


def compress(ids: np.ndarray, lengths: np.ndarray) -> Grammar:
    """Build the grammar of some documents' ids, given end to end, until no pair is frequent."""
    symbols = ids.astype(np.uint32)
    first_rule = int(symbols.max()) + 1 if len(symbols) else 0
    last = np.zeros(len(symbols), bool)
    last[np.cumsum(lengths)[lengths > 0] - 1] = True
    # Replaced symbols stay in place and are passed over, so that a pass costs only as much as the pairs it looks at.
    place = np.min_scalar_type(-len(symbols) - 1)
    after, before = np.arange(1, len(symbols) + 1, dtype=place), np.arange(-1, len(symbols), dtype=place)
    kept = np.ones(len(symbols), bool)
    rules = [np.zeros((0, 2), np.uint32)]
    made, at, recounted = 0, np.flatnonzero(~last), False
    while True:
        follower = after[at]
        pair = symbols[at].astype(np.uint64)
        pair <<= np.uint64(32)
        pair |= symbols[follower]
        rank, count = _frequent(pair)
        taken = _apart(follower[:-1] == at[1:], rank, count)
        used = np.bincount(rank[taken], minlength=count + 1) >= LEAST_PAIRS // 2
        taken = taken[used[rank[taken]]]
        if not len(taken):
            if recounted:
                break
            # Pairs that gave way to others were not counted since, so all are counted once more.
            at, recounted = np.flatnonzero(kept & ~last), True
            continue
        where, gone = at[taken], follower[taken]
        new = (np.cumsum(used) - 1)[rank[taken]]
        pairs = np.zeros((int(used.sum()), 2), np.uint32)
        pairs[new, 0], pairs[new, 1] = symbols[where], symbols[gone]
        symbols[where] = first_rule + made + new
        last[where] = last[gone]
        kept[gone] = False
        after[where] = after[gone]
        before[after[gone]] = where
        rules.append(pairs)
        made += len(pairs)
        # Only pairs with a new symbol can have become frequent.
        beside = np.stack([before[where], where], 1).ravel()
        beside = beside[np.diff(beside, prepend=-1) > 0]
        at = beside[~last[beside]]
    ends = np.zeros(len(lengths) + 1, np.int64)
    ends[1:][lengths > 0] = np.flatnonzero(last[kept]) + 1
    return Grammar(first_rule, np.concatenate(rules), symbols[kept], np.maximum.accumulate(ends))


def _frequent(pair: np.ndarray) -> tuple[np.ndarray, int]:
    """Each pair's rank among the frequent ones, most frequent first, and how many those are, which is the rank of all others.

    Pairs are counted by hash.  Where two frequent ones meet in the table, the lesser waits for a later pass.
    """
    hashed = ((pair * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(32)).astype(np.uint32)
    ordered = np.sort(hashed)
    at = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]])) if len(ordered) else np.zeros(0, np.int64)
    often = np.diff(np.append(at, len(ordered)))
    frequent = np.flatnonzero(often >= LEAST_PAIRS)
    keys = ordered[at[frequent[np.argsort(-often[frequent], kind="stable")]]]
    count = len(keys)
    shift = np.uint32(32 - max(16, min(24, count.bit_length() + 4)))
    table = np.full(1 << (32 - int(shift)), count, np.int32)
    table[(keys >> shift)[::-1]] = np.arange(count - 1, -1, -1, dtype=np.int32)
    rank = table[hashed >> shift]
    rank[np.append(keys, np.uint32(0))[rank] != hashed] = count
    # Of different pairs with one hash, the first keeps it.
    own = np.zeros(count + 1, np.uint64)
    own[rank[::-1]] = pair[::-1]
    rank[own[rank] != pair] = count
    return rank, count


def _apart(beside: np.ndarray, rank: np.ndarray, count: int) -> np.ndarray:
    """Which of some pairs to replace, ``beside`` telling whether each shares a symbol with the next: where frequent ones overlap, the more frequent, and every second one of a run of equal ones."""
    taken = rank < count
    taken[1:] &= ~beside | (rank[1:] <= rank[:-1])
    taken[:-1] &= ~beside | (rank[:-1] <= rank[1:])
    again = np.flatnonzero(beside & (rank[1:] == rank[:-1]) & (rank[1:] < count)) + 1
    if len(again):
        start = np.maximum.accumulate(np.where(np.diff(again, prepend=-1) != 1, again, 0))
        taken[again[(again - start) % 2 == 0]] = False
    return np.flatnonzero(taken)


class Decoder:
    """Expand symbols of a grammar; each rule is expanded once."""

    def __init__(self, first_rule: int, rules: np.ndarray, lengths: np.ndarray):
        # Symbols below first_rule stand for themselves; the table holds the rules' ids end to end.
        self.first_rule = first_rule
        self.length = lengths
        self.start = np.cumsum(lengths) - lengths
        self.flat = np.zeros(int(lengths.sum()), np.uint32)
        for i, to in _layers(first_rule, rules):
            ids, _ = self.decode(rules[i:to].ravel())
            self.flat[self.start[i] : self.start[i] + len(ids)] = ids

    def decode(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the symbols end to end, and how many each stands for."""
        plain = symbols < self.first_rule
        rule = np.where(plain, 0, symbols.astype(np.int64) - self.first_rule)
        length = np.where(plain, 1, self.length[rule]) if len(self.length) else np.ones(len(symbols), np.int64)
        source = np.concatenate([self.flat, symbols[plain]])
        start = self.start[rule] if len(self.length) else np.zeros(len(symbols), np.int64)
        start[plain] = len(self.flat) + np.arange(int(plain.sum()))
        return gather(source, start, length), length


__all__ = ["Decoder", "Grammar", "LEAST_PAIRS", "compress"]
