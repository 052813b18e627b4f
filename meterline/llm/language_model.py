"""Score texts with a hidden Markov language model that learns from the corpus itself.

Hidden states follow each other along a text, and each state has its own habits of words; after
training they stand for languages, subjects and registers.  Baum-Welch training counts, over all
training texts, how often each state is expected to follow another and to say a word.  Partitions
sum their counts, and the sums become the next model.  The probability of a text comes from the
exact forward recursion, whose steps are scaled so that long texts do not underflow.

How often each word of the corpus occurs in the training texts is counted exactly, however
many words there are.  A word is said by way of its class: ``P(word | state) = P(class | state) * count
of the word / count of its class``.  Classes are fixed in number, so that the states' habits stay small
enough to send to every task: a word's class is given by its hash, but for those that occur once, which share a class
with all unknown words.  How often training meets a word for the first time tells how likely unknown words are, so half of
that class is theirs.  The probabilities of all known words and one unknown word sum to one in every state.

Texts are lower-cased (A to Z only) and split into words at ASCII white space; each ends with an end
token.  A null text is empty, which leaves the end token.  Rows that repeat a document count and are
scored on their own.  Without training texts, both scores are those of the unigram model.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterline.llm.hidden_markov import Model, Texts, expected_counts, forward
from meterline.llm.staging import stage
from meterline.llm.words import split_words, steps

#: Hidden states, classes of words (as many as 16 bits can number), and passes over the corpus.
STATES, CLASSES, PASSES = 8, 1 << 16, 3
#: Share of every state's habits that is the corpus's as a whole.
COMMON = 0.01
#: Stands for the end token among the hashes of words.
END = np.uint64(0x5EED)
#: Bytes of text in a block, whose words are looked up together.
BLOCK_BYTES = 8 << 20
BLOCKS = "block long, doc_ids array<long>, held_out array<boolean>, lengths array<long>, tokens binary, words array<long>, times array<long>"
CODED = """doc_ids array<long>, held_out array<boolean>, lengths array<long>, classes binary, n_known array<long>, base array<double>,
    inside array<double>, n_once array<long>, n_words long, n_single long"""
SCORED = "doc_id long, held_out boolean, n_tokens long, n_known long, base double, score double"


def _list(values: np.ndarray | pa.Array) -> pa.Array:
    values = values if isinstance(values, pa.Array) else pa.array(values)
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)


def _split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of documents, with each word as a number in the block's own list of words and their occurrences in training."""
    block = TaskContext.get().partitionId() << 32
    for batch in steps(batches, limit=BLOCK_BYTES):
        found = [split_words(pc.ascii_lower(part.column("text"))) for part in steps(iter([batch]))]
        lengths = np.concatenate([part.counts() for part in found]) + 1
        hashes = np.full(int(lengths.sum()), END)
        inside = np.ones(len(hashes), bool)
        inside[np.cumsum(lengths) - 1] = False
        hashes[inside] = np.concatenate([part.hash for part in found])
        del found
        words, tokens, often = np.unique(hashes, return_inverse=True, return_counts=True)
        # Frequent words get small numbers, whose upper halves are zero and take no space.
        order = np.argsort(-often, kind="stable")
        words, tokens = words[order], np.argsort(order).astype(np.uint32)[tokens]
        halves = tokens.view(np.uint16).reshape(-1, 2).T
        training = np.repeat(~batch.column("held_out").to_numpy(zero_copy_only=False), lengths)
        times = np.bincount(tokens[training], minlength=len(words))
        ids = [pa.array([block], pa.int64()), _list(batch.column("doc_id")), _list(batch.column("held_out")), _list(lengths)]
        yield pa.record_batch([*ids, pa.array([halves.tobytes()]), _list(words.view(np.int64)), _list(times)], ["block", "doc_ids", "held_out", "lengths", "tokens", "words", "times"])
        block += 1


def _code(blocks: pa.Table, counts: pa.Table) -> pa.Table:
    """Replace a block's words by their classes, and sum up what depends on the words alone."""
    place = counts.column("place").to_numpy()
    count, kind = np.zeros(len(place), np.int64), np.zeros(len(place), np.uint16)
    count[place], kind[place] = counts.column("count").to_numpy(), counts.column("class").to_numpy()
    first = counts.column("count").to_numpy()[counts.column("first").to_numpy()]
    tokens = np.frombuffer(blocks.column("tokens")[0].as_py(), np.uint16).reshape(2, -1).T.ravel().view(np.uint32)
    lengths = blocks.column("lengths")[0].values.to_numpy()
    text = np.repeat(np.arange(len(lengths)), lengths)
    per_text = lambda values: np.bincount(text, values[tokens], len(lengths))
    whole = lambda values: _list(per_text(values).astype(np.int64))
    columns = [
        *(blocks.column(name).combine_chunks() for name in ("doc_ids", "held_out", "lengths")), pa.array([kind[tokens].tobytes()]), whole(count > 0),
        _list(per_text(np.log10(count + 0.5))), _list(per_text(np.log10(np.maximum(count, 1)))), whole(count == 1),
        pa.array([int((first > 0).sum())]), pa.array([int((first == 1).sum())]),
    ]
    return pa.table(columns, ["doc_ids", "held_out", "lengths", "classes", "n_known", "base", "inside", "n_once", "n_words", "n_single"])


def code_texts(documents: DataFrame, held_out: Column) -> DataFrame:
    """Documents in blocks, each token as its class, with sums over the exact counts of its words."""
    split = documents.select("doc_id", "text", F.coalesce(held_out, F.lit(False)).alias("held_out")).mapInArrow(_split, BLOCKS)
    blocks = stage(split, "text-blocks")
    # Each block asks once for each of its words, so that even a very common word has few rows.
    words = blocks.select("block", F.posexplode(F.arrays_zip("words", "times")).alias("place", "w")).select("block", "place", F.col("w.words").alias("word"), F.col("w.times").alias("times"))
    same = Window.partitionBy("word")
    counts = words.select("block", "place", "word", F.sum("times").over(same).alias("count"), (F.row_number().over(same.orderBy("block")) == 1).alias("first"))
    kind = F.when(F.col("count") > 1, F.pmod("word", F.lit(CLASSES - 1)) + 1).otherwise(0).cast("int")
    classed = counts.select("block", "place", "count", "first", kind.alias("class"))
    return stage(blocks.drop("words", "times").groupBy("block").cogroup(classed.groupBy("block")).applyInArrow(_code, CODED), "coded-texts")


def _layout(row: dict[str, pa.Scalar], kept: np.ndarray) -> Texts:
    lengths = row["lengths"].values.to_numpy()
    classes = np.frombuffer(row["classes"].as_py(), np.uint16)
    return Texts.lay_out(classes[np.repeat(kept, lengths)], lengths[kept])


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict[str, pa.Scalar]]:
    for batch in batches:
        for i in range(batch.num_rows):
            yield {name: batch.column(name)[i] for name in batch.schema.names}


def _improve(coded: DataFrame, model: Model) -> Model:
    """One pass of Baum-Welch training over all training texts."""
    states = len(model.first)

    def expect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((CLASSES + 1 + states, states))
        for row in _rows(batches):
            training = ~row["held_out"].values.to_numpy(zero_copy_only=False)
            if training.any():
                first, moves, said = expected_counts(_layout(row, training), model)
                total += np.concatenate([said, first[None], moves])
        used = np.flatnonzero(total.any(1))
        yield pa.record_batch([pa.array(used), *(pa.array(total[used, s]) for s in range(states))], ["place", *(f"s{s}" for s in range(states))])

    columns = [f"s{s}" for s in range(states)]
    summed = coded.select("held_out", "lengths", "classes").mapInArrow(expect, "place long, " + ", ".join(f"{c} double" for c in columns))
    # One row for each class and state, however large the corpus is.
    found = summed.groupBy("place").agg(*[F.sum(c).alias(c) for c in columns]).toArrow()
    total = np.zeros((CLASSES + 1 + states, states))
    total[found.column("place").to_numpy()] = np.stack([found.column(c).to_numpy() for c in columns], 1)
    said, first, moves = total[:CLASSES], total[CLASSES] + 1, total[CLASSES + 1 :] + 1
    said[0] = 2 * said[0] + 1  # words met once, and as many unknown ones
    of_class = said.sum(1, keepdims=True)
    habits = (1 - COMMON) * said / said.sum(0) + COMMON * of_class / of_class.sum()
    habits[1:] /= np.maximum(of_class[1:], 1e-9)
    return Model(*(x.astype(np.float32) for x in (first / first.sum(), moves / moves.sum(1, keepdims=True), habits)))


def train(coded: DataFrame, states: int = STATES, passes: int = PASSES) -> Model:
    """Train from a start in which every state slightly prefers some classes at random and tends to stay."""
    stay = np.full((states, states), 0.1 / states) + 0.9 * np.eye(states)
    prefer = np.random.default_rng(0).uniform(0.5, 1.5, (CLASSES, states))
    model = Model(*(x.astype(np.float32) for x in (np.full(states, 1 / states), stay, prefer)))
    for _ in range(passes):
        model = _improve(coded, model)
    return model


def score_texts(documents: DataFrame, held_out: Column, states: int = STATES, passes: int = PASSES) -> DataFrame:
    """Log10 probability of every text, from a model that learns from those not held out.

    Columns: doc_id, held_out, n_tokens, n_known (tokens met in training), train_tokens, base_score (of the
    unigram model) and score.
    """
    coded = code_texts(documents, held_out)
    training = F.aggregate(F.zip_with("held_out", "lengths", lambda out, n: F.when(out, 0).otherwise(n)), F.lit(0).cast("long"), lambda a, b: a + b)
    sums = coded.agg(F.sum(training), F.sum("n_words"), F.sum("n_single")).first()
    n_train, n_words, n_single = (int(x or 0) for x in sums)
    model = train(coded, states, passes) if n_train else None

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            every = {name: row[name].values for name in ("doc_ids", "held_out", "lengths", "n_known", "base")}
            value = every["base"].to_numpy()
            if model is not None:
                known, once = row["n_known"].values.to_numpy(), row["n_once"].values.to_numpy()
                unknown = every["lengths"].to_numpy() - known
                likely, _, _ = forward(_layout(row, np.ones(len(known), bool)), model)
                value = likely / np.log(10) + row["inside"].values.to_numpy() + unknown * np.log10(0.5) + once * np.log10(0.5 / max(n_single, 1))
            yield pa.record_batch([*every.values(), pa.array(value)], ["doc_id", "held_out", "n_tokens", "n_known", "base", "score"])

    scored = coded.mapInArrow(score, SCORED)
    scale = F.col("n_tokens") * F.log10(F.lit(n_train + 0.5 * (n_words + 1)))
    base = F.col("base") - scale
    return scored.select("doc_id", "held_out", "n_tokens", "n_known", F.lit(n_train).cast("long").alias("train_tokens"), base.alias("base_score"), (F.col("score") if n_train else base).alias("score"))


__all__ = ["code_texts", "score_texts", "train"]
