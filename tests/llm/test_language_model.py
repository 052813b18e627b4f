"""Language-model scores against plain counts, all state paths, and held-out texts.  All texts are made up."""

from __future__ import annotations

import itertools
import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from meterline.llm import language_model
from meterline.llm.hidden_markov import Model, Texts, expected_counts, forward

SCHEMA = "doc_id long, text string, score string"


def random_model(states: int, words: int) -> Model:
    pick = np.random.default_rng(2)
    share = lambda shape, axis: (lambda x: x / x.sum(axis, keepdims=True))(pick.random(shape))
    return Model(share(states, 0), share((states, states), 1), share((words, states), 0))


def test_recursion_sums_over_all_paths():
    model, texts = random_model(3, 4), [[0, 1, 2, 3], [2], [3, 3], [1, 0, 1]]
    laid = Texts.lay_out(np.concatenate(texts), np.array(list(map(len, texts))))
    found, _, _ = forward(laid, model)
    first, moves, said = expected_counts(laid, model)
    want_first, want_moves, want_said = np.zeros(3), np.zeros((3, 3)), np.zeros((4, 3))
    for text, score in zip(texts, found, strict=True):
        paths = {}
        for path in itertools.product(range(3), repeat=len(text)):
            p = model.first[path[0]] * np.prod([model.follow[a, b] for a, b in itertools.pairwise(path)])
            paths[path] = p * np.prod([model.emit[w, s] for w, s in zip(text, path, strict=True)])
        total = sum(paths.values())
        assert score == pytest.approx(math.log(total))
        for path, p in paths.items():
            want_first[path[0]] += p / total
            for a, b in itertools.pairwise(path):
                want_moves[a, b] += p / total
            for w, s in zip(text, path, strict=True):
                want_said[w, s] += p / total
    for got, want in ((first, want_first), (moves, want_moves), (said, want_said)):
        np.testing.assert_allclose(got, want)


def test_scores_of_texts_in_two_languages(spark, monkeypatch):
    """Counts match plain ones, held-out texts are likelier than under the unigram model, and words sum to one."""
    monkeypatch.setattr(language_model, "BLOCK_BYTES", 20_000)
    pick = random.Random(5)
    tongue = [[f"{p}{i}" for i in range(60) for _ in range(1 + 300 // (i + 5))] for p in "AB"]
    texts = [" ".join(pick.choice(tongue[i % 2]) if pick.random() < 0.97 else f"new{pick.random()}" for _ in range(pick.randint(1, 80))) for i in range(800)]
    rows = [*((i, t, "x") for i, t in enumerate(texts)), (900, None, "x"), (901, " \n", None), (902, "A1\ta1 Ä1", "x"), (902, "a1", "x"), (None, "b2", "x")]
    table = spark.createDataFrame(rows, SCHEMA).repartition(4)
    found = language_model.score_texts(table, F.col("doc_id") % 5 == 1).collect()
    lower = lambda t: [*(re.sub("[A-Z]", lambda m: m.group().lower(), w) for w in re.findall(r"[^\x20\x09-\x0D]+", t or "")), None]
    held = lambda i: i is not None and i % 5 == 1
    count = Counter(w for i, t, _ in rows if not held(i) for w in lower(t))
    n, v = sum(count.values()), len(count)
    plain = lambda t: (len(lower(t)), sum(w in count for w in lower(t)), round(sum(math.log10((count[w] + 0.5) / (n + 0.5 * (v + 1))) for w in lower(t)), 6))
    order = lambda r: (r[0] is None, r[0] or 0, *r[1:])
    assert sorted(((r.doc_id, r.n_tokens, r.n_known, round(r.base_score, 6)) for r in found), key=order) == sorted(((i, *plain(t)) for i, t, _ in rows), key=order)
    assert {r.train_tokens for r in found} == {n}
    out = [r for r in found if r.held_out]
    assert sum(r.score for r in out) > 0.93 * sum(r.base_score for r in out) and all(r.score < 0 for r in found)


def test_single_words_and_the_unknown_word_sum_to_one(spark):
    texts = ["a b", "a b", "a a c d", "b e"]
    known = ["a", "b", "c", "d", "e", "never"]
    # Texts of one word, and the empty text, are held out: together with the end they cover two-token texts.
    rows = [*((i * 5, t, "x") for i, t in enumerate(texts)), *((i * 5 + 1, w, "x") for i, w in enumerate(known)), (901, "", "x")]
    found = language_model.score_texts(spark.createDataFrame(rows, SCHEMA), F.col("doc_id") % 5 == 1, states=1).collect()
    by_text = {r.doc_id: r.score for r in found}
    end = 10 ** by_text[901]
    assert sum(10 ** by_text[i * 5 + 1] / end for i in range(len(known))) + end == pytest.approx(1, abs=1e-5)


def test_scores_without_training_texts(spark):
    table = spark.createDataFrame([(1, "a b", "x")], SCHEMA)
    row = language_model.score_texts(table, F.lit(True)).first()
    assert (row.n_tokens, row.n_known, row.train_tokens, row.base_score, row.score) == (3, 0, 0, 0.0, 0.0)
    assert language_model.score_texts(table.limit(0), F.lit(True)).count() == 0
