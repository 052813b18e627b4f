"""The steps of a hidden Markov model over many texts at once."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class Texts:
    """Texts as numbers of words, laid out by position: all first words, then all second words, and so on.

    Texts are in order of falling length, so those that have a word at a position are the first ones.
    """

    words: np.ndarray
    active: np.ndarray  #: texts that have a word at each position
    order: np.ndarray  #: which text stands at each place

    @classmethod
    def lay_out(cls, words: np.ndarray, lengths: np.ndarray) -> Texts:
        order = np.argsort(-lengths, kind="stable")
        size = lengths[order]
        longest = int(size[0]) if len(size) else 0
        active = len(size) - np.searchsorted(size[::-1], np.arange(longest), side="right")
        start = (np.cumsum(lengths) - lengths)[order]
        text = np.repeat(np.arange(len(size)), size)
        place = np.arange(len(words)) - np.repeat(np.cumsum(size) - size, size)
        by_position = np.empty(len(words), np.int64)
        by_position[(np.cumsum(active) - active)[place] + text] = start[text] + place
        return cls(words[by_position], active, order)


@dataclass
class Model:
    """Probabilities of the first state, of each next state, and of each word in each state (words by row)."""

    first: np.ndarray
    follow: np.ndarray
    emit: np.ndarray


def forward(texts: Texts, model: Model, keep: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Natural log probability of each text, and if kept the scaled state probabilities and scales of every word.

    Each word's probabilities are scaled to a sum of one, and the logs of the scales add up to the text's.
    """
    total = np.zeros(len(texts.order))
    states = np.empty((len(texts.words) if keep else 0, len(model.first)), model.emit.dtype)
    scales = np.empty(len(texts.words), model.emit.dtype)
    now, at = None, 0
    for active in texts.active.tolist():
        come = np.broadcast_to(model.first, (active, len(model.first))) if now is None else now[:active] @ model.follow
        now = come * model.emit[texts.words[at : at + active]]
        scale = scales[at : at + active] = now @ np.ones(now.shape[1], now.dtype)
        now /= scale[:, None]
        if keep:
            states[at : at + active] = now
        at += active
    place = np.arange(len(texts.words)) - np.repeat(np.cumsum(texts.active) - texts.active, texts.active)
    total += np.bincount(place, np.log(scales.astype(np.float64)), len(total))
    back = np.empty_like(total)
    back[texts.order] = total
    return back, states, scales


def expected_counts(texts: Texts, model: Model) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """How often each state comes first, follows each state, and says each word, as the model expects from the texts."""
    _, states, scales = forward(texts, model, keep=True)
    moves = np.zeros(model.follow.shape)
    later, at = states[:0], len(texts.words)
    for active in texts.active[::-1].tolist():
        at -= active
        now, n = states[at : at + active], len(later)
        # What each state here makes of all later words of the text, and of this one too, for the step before.
        onward = later @ model.follow.T
        ahead = model.emit[texts.words[at : at + active]]
        ahead /= scales[at : at + active, None]
        moves += now[:n].T @ later
        now[:n] *= onward
        ahead[:n] *= onward
        later = ahead
    first = states[: texts.active[0]].sum(0) if len(texts.active) else np.zeros(len(model.first))
    said = np.stack([np.bincount(texts.words, s, len(model.emit)) for s in states.T], 1)
    return first, moves * model.follow, said
