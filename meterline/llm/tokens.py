"""Token ids of whole texts, encoding each distinct word once.

Both supported kinds of tokenizer (byte-level BPE and BPE with word ends) cut a
text before white space that follows a word, so the ids of a text are the ids of
its words, each with the white space before it, end to end.  A text with white
space other than spaces and line ends is encoded as a whole.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain, compress, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: White space after which a text may not be cut.
_OTHER_SPACE = re.compile(r"[^\S \n]|[\x1c-\x1f\x85]")
_OTHER_SPACES = [c for c in map(chr, range(0x3001)) if _OTHER_SPACE.match(c)]
#: Distinct words remembered by a worker process; beyond it, the half that was met least is forgotten.
REMEMBERED_WORDS = 600_000
#: Bytes of text to encode at a time; a longer text is encoded alone.
ENCODE_BYTES = 8 << 20
#: Marks that may end a plain word.
_MARKS = frozenset(".,;:!?")


def gather(flat: np.ndarray, start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """The runs ``flat[start : start + length]`` end to end."""
    total = int(length.sum())
    if not total:
        return flat[:0]
    keep = length > 0
    start, length = start[keep], length[keep]
    step = np.ones(total, np.int64)
    step[0] = start[0]
    at = np.cumsum(length[:-1])
    step[at] = start[1:] - (start[:-1] + length[:-1] - 1)
    return flat[np.cumsum(step, out=step)]


@dataclass
class Pieces:
    """The parts of some texts that encode on their own, each distinct word once.

    ``words[code[i]]`` is part i, which has a space before it unless it begins with
    a line end.  At ``special`` stand parts that are taken as they are instead:
    a text's first word, or a whole text that may not be cut.
    """

    words: list[str]
    code: np.ndarray
    counts: np.ndarray  #: parts of each text
    special: np.ndarray
    parts: list[tuple[str]]


def _pieces(texts: pa.Array) -> Pieces:
    texts = texts.cast(pa.large_string()).fill_null("")
    lists = pc.split_pattern(pc.replace_substring(texts, "\n", " \n"), " ")
    coded = lists.flatten().dictionary_encode()
    words, code = coded.dictionary.to_numpy(zero_copy_only=False).tolist(), coded.indices.to_numpy()
    binding = pa.array(["", "\n"], coded.dictionary.type)
    counts = lists.value_lengths().to_numpy().astype(np.int64)
    first = np.cumsum(counts) - counts
    # White space in a row, or of another kind, may bind to what follows.
    binds = pc.is_in(coded.dictionary, value_set=binding).to_numpy(zero_copy_only=False)
    together = "".join(words)
    if any(c in together for c in _OTHER_SPACES):
        binds |= np.fromiter((bool(_OTHER_SPACE.search(w)) for w in words), bool, len(words))
    whole = np.logical_or.reduceat(binds[code], first) if len(first) else np.zeros(0, bool)
    keep = np.repeat(~whole, counts)
    keep[first] = pc.not_equal(texts, "").to_numpy(zero_copy_only=False)
    own = np.flatnonzero(keep[first])
    special = (np.cumsum(keep) - 1)[first[own]]
    parts = [(texts[i].as_py() if whole[i] else words[code[first[i]]],) for i in own.tolist()]
    return Pieces(words, code[keep], np.where(whole, keep[first], counts), special, parts)


class Encoder:
    """Encode texts with a ``tokenizers`` file; control strings within texts are ordinary text."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task per core
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.encode_special_tokens = True
        self._between = self._separator()
        pieces = [text for text, _ in self._tokenizer.pre_tokenizer.pre_tokenize_str(" ab cd, ef\ngh")] if self._tokenizer.normalizer is None else []
        #: Whether the model gets a space and the letters after it as one piece, and marks and line ends as others.
        self._plain = pieces == ["Ġab", "Ġcd", ",", "Ġef", "Ċ", "gh"]
        #: How the model writes each letter met so far; null for one that the tokenizer does not join to others.
        self._letters: dict[int, str | None] = {}
        self._forget()

    def _forget(self) -> None:
        self._known: dict[str | tuple[str], int] = {}
        self._flat = np.zeros(1 << 20, np.uint32)
        self._start = np.zeros(1 << 18, np.int64)
        self._used = 0
        self._met = np.zeros(0, np.int32)

    def _forget_rare(self) -> None:
        """Keep the half of the words that was met in the most calls; what earlier calls count halves each time."""
        words, met, flat, start = list(self._known), self._met, self._flat, self._start
        keep = np.sort(np.argsort(-met, kind="stable")[: len(words) // 2])
        length = start[keep + 1] - start[keep]
        self._forget()
        self._remember([words[i] for i in keep.tolist()], gather(flat, start[keep], length), length)
        self._met = met[keep] // 2

    def _separator(self) -> tuple[str, int]:
        """A string that encodes to one id between two words and leaves theirs as they are."""
        encode = lambda text: self._tokenizer.encode(text, add_special_tokens=False).ids
        for text in ("\n", " \x01"):
            ids, left, right = encode(f" a{text} b"), encode(" a"), encode(" b")
            if len(ids) == len(left) + len(right) + 1 and ids[: len(left)] == left and ids[len(left) + 1 :] == right:
                return text, ids[len(left)]
        return "", -1

    def _encode_words(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts end to end, and how many each has: many texts at a time, with separators, where these stay apart."""
        text, mark = self._between
        if text and texts:
            joined = [text.join(texts[i : i + 1000]) + text for i in range(0, len(texts), 1000)]
            flat = np.concatenate([np.array(e.ids, np.uint32) for e in self._tokenizer.encode_batch_fast(joined, add_special_tokens=False)])
            ends = np.flatnonzero(flat == mark)
            if len(ends) == len(texts):
                return flat[flat != mark], np.diff(ends, prepend=-1) - 1
        return self._encode_apart(texts)

    def _encode_apart(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids = [e.ids for e in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        return np.fromiter((x for one in ids for x in one), np.uint32), np.fromiter(map(len, ids), np.int64, len(ids))

    def _are_plain(self, words: list[str]) -> list[bool]:
        """Whether each word is all letters, but for a mark at its end."""
        plain = [w.isalpha() or (w[-1] in _MARKS and w[:-1].isalpha()) for w in words]
        for letter in set("".join(compress(words, plain))) - _MARKS:
            if ord(letter) not in self._letters:
                pieces = self._tokenizer.pre_tokenizer.pre_tokenize_str(f"a{letter}a")
                self._letters[ord(letter)] = pieces[0][0][1:-1] if len(pieces) == 1 else None
        apart = {chr(code) for code, form in self._letters.items() if form is None}
        return [p and apart.isdisjoint(w) for p, w in zip(plain, words, strict=True)] if apart else plain

    def _encode_plain(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The same for words of letters after a space or line end, perhaps with a mark at the end: the model alone encodes them."""
        tokenize, letters = self._tokenizer.model.tokenize, self._letters
        mark_id, line_id = {m: self._tokenizer.model.token_to_id(m) for m in _MARKS}, self._tokenizer.model.token_to_id("Ċ")
        flat, ends = [], [0]
        for word in words:
            mark = mark_id.get(word[-1])
            stem = word if mark is None else word[:-1]
            if not stem.isascii():
                stem = stem.translate(letters)
            if stem[0] == "\n":
                flat.append(line_id)
                flat += [t.id for t in tokenize(stem[1:])]
            else:
                flat += [t.id for t in tokenize("Ġ" + stem)]
            if mark is not None:
                flat.append(mark)
            ends.append(len(flat))
        return np.array(flat, np.uint32), np.diff(ends)

    def _learn(self, words: list[str | tuple[str]]) -> None:
        # Only words after a space can share a text with others.
        spaced = [w for w in words if isinstance(w, str) and w[0] != "\n"]
        lines = [w for w in words if isinstance(w, str) and w[0] == "\n"]
        if self._plain:
            ordinary = [*spaced, *lines]
            is_plain = self._are_plain([*spaced, *(w[1:] for w in lines)])
            if plain := list(compress(ordinary, is_plain)):
                self._remember(plain, *self._encode_plain(plain))
            spaced, lines = ([w for w, known in zip(part, flags, strict=True) if not known] for part, flags in ((spaced, is_plain[: len(spaced)]), (lines, is_plain[len(spaced) :])))
        if spaced:
            self._remember(spaced, *self._encode_words([" " + w for w in spaced]))
        if others := lines + [w for w in words if not isinstance(w, str)]:
            self._remember(others, *self._encode_apart([w if isinstance(w, str) else w[0] for w in others]))

    def _remember(self, words: list[str | tuple[str]], flat: np.ndarray, length: np.ndarray) -> None:
        n = len(self._known)
        while self._used + len(flat) > len(self._flat):
            self._flat = np.concatenate([self._flat, np.zeros_like(self._flat)])
        while n + len(words) + 1 > len(self._start):
            self._start = np.concatenate([self._start, np.zeros_like(self._start)])
        self._flat[self._used : self._used + len(flat)] = flat
        self._start[n + 1 : n + len(words) + 1] = self._used + np.cumsum(length)
        self._used += len(flat)
        self._known.update(zip(words, range(n, n + len(words)), strict=True))
        self._met = np.concatenate([self._met, np.zeros(len(words), np.int32)])

    def _places(self, words: Sequence[str | tuple[str]]) -> np.ndarray:
        """Where each word is remembered, after learning those that are new."""
        at = np.fromiter(map(self._known.get, words, repeat(-1)), np.int64, len(words))
        missing = np.flatnonzero(at < 0)
        if len(missing):
            fresh = [words[i] for i in missing.tolist()]
            self._learn(list(dict.fromkeys(fresh)))
            at[missing] = np.fromiter(map(self._known.__getitem__, fresh), np.int64, len(fresh))
        self._met[at] += 1
        return at

    def encode(self, texts: pa.Array | Sequence[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts end to end, and the number of ids of each; null counts as empty."""
        if len(self._known) > REMEMBERED_WORDS:
            self._forget_rare()
        pieces = _pieces(texts if isinstance(texts, pa.Array) else pa.array(texts, pa.large_string()))
        shared = np.ones(len(pieces.code), bool)
        shared[pieces.special] = False
        met = np.zeros(len(pieces.words), bool)
        met[pieces.code[shared]] = True
        used = np.flatnonzero(met)
        place = np.zeros(len(pieces.words), np.int64)
        place[used] = self._places([pieces.words[i] for i in used.tolist()])
        at = place[pieces.code]
        at[pieces.special] = self._places(pieces.parts)
        start = self._start[at]
        length = self._start[at + 1] - start
        sums = np.concatenate([[0], np.cumsum(length)])
        bounds = np.concatenate([[0], np.cumsum(pieces.counts)])
        return gather(self._flat, start, length), np.diff(sums[bounds])


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """The encoder of this worker process for a tokenizer file."""
    return Encoder(path)


def frugal(work: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """``work`` on a task's batches, after which the process gives back the memory that Arrow no longer uses.

    Spark keeps the process for later tasks, also of other jobs, which need the memory themselves.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from work(batches)
        pa.default_memory_pool().release_unused()

    return run


def with_end(ids: np.ndarray, lengths: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """Append ``end_id`` to each text's ids."""
    ends = np.cumsum(lengths + 1) - 1
    out = np.full(len(ids) + len(lengths), end_id, np.uint32)
    keep = np.ones(len(out), bool)
    keep[ends] = False
    out[keep] = ids
    return out, lengths + 1


__all__ = ["ENCODE_BYTES", "Encoder", "encoder", "frugal", "gather", "with_end"]
