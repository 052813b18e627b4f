"""Quality rules whose thresholds adapt to each language and source.

Every document gets counts over its whole text.  Quantile sketches of the rates
made from them are built per language and source; sketches merge, so a group with
few documents uses those of its language, and a rare language those of all.  A
document is rejected when a rate lies far above what is usual for its group.

Junk only raises rates, so the spread of a group is taken below its median, where its
clean documents lie.  No group may exceed the limits of its language, nor those of all
documents where a rate means the same in every language: a source that is mostly junk
does not set its own standard.

A null or empty text has no words.  A null language or source is a group like any
other.  Repeated rows count as often as they occur.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterline.llm.staging import stage
from meterline.llm.words import Words, mix, span_hashes, split_words, steps

SYMBOLS = "#*$%&|<>"
#: Documents equal in these get the same verdict.
IDENTITY = ("doc_id", "lang", "source", "text_key")
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
#: Rate, and how far above the middle of its group it must at least lie to be rejected.
RATES = {
    "symbol_rate": ("try_divide(n_symbols, word_chars)", 0.08),
    "dup_line_rate": ("try_divide(n_dup_lines, n_lines)", 0.4),
    "repeat_rate": ("try_divide(n_repeat_words, n_words)", 0.25),
    "upper_rate": ("try_divide(n_upper, word_chars)", 0.3),
    "word_length": ("try_divide(word_chars, n_words)", 4.0),
}
#: Rates that depend on how a language is written; other languages say nothing about them.
WRITTEN = ("upper_rate", "word_length")
#: Fails texts that are too short, or have more than half of their words in repeated windows.
BASE_RULE = "n_words < 50 OR 100 * n_repeat_words > 50 * n_words"
#: Spreads (median less lower quartile) above the median from which a rate is rejected.
SPREADS = 6.0
#: Documents a group needs for thresholds of its own.
LEAST_DOCUMENTS = 200

_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(SYMBOLS.encode())] = True
_UPPER = np.zeros(256, bool)
_UPPER[65:91] = True


def _sums(marks: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    total = np.concatenate([[0], np.cumsum(marks)])
    return total[end] - total[start]


def _repeated_words(words: Words) -> np.ndarray:
    """Per text, the words within three-word windows that occur twice or more in it."""
    first, window = words.windows(3)
    window = mix(window + words.doc[first].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(window)
    ordered = window[order]
    same = np.zeros(len(ordered) + 1, bool)
    same[1:-1] = ordered[1:] == ordered[:-1]
    start = first[order[same[1:] | same[:-1]]]
    covered = np.zeros(len(words.doc) + 2, bool)
    for k in range(3):
        covered[start + k] = True
    return np.bincount(words.doc[covered[:-2]], minlength=len(words.offsets) - 1)


def _lines(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Per text, its lines with a word, and those of them that equal an earlier one."""
    data, offsets, n = words.data, words.offsets, len(words.offsets) - 1
    breaks = np.flatnonzero(data == 10)
    start = np.unique(np.concatenate([offsets[:-1], breaks + 1]))
    start = start[start < len(data)]
    # A line ends at its break, or where its text ends.
    doc = np.searchsorted(offsets, start, side="right") - 1
    following = np.searchsorted(breaks, start)
    end = np.minimum(np.append(breaks, len(data))[following], offsets[doc + 1])
    has_word = np.searchsorted(words.start, end) > np.searchsorted(words.start, start)
    start, end, doc = start[has_word], end[has_word], doc[has_word]
    line = mix(span_hashes(data, start, end) + doc.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    _, earliest = np.unique(line, return_index=True)
    lines = np.bincount(doc, minlength=n)
    return lines, lines - np.bincount(doc[earliest], minlength=n)


def _with_key(documents: DataFrame) -> DataFrame:
    """Adds ``text_key``, which tells apart the texts of documents that share a doc_id or have none."""
    return documents.withColumn("text_key", F.xxhash64(F.coalesce("text", F.lit(""))))


def measure(documents: DataFrame) -> DataFrame:
    """doc_id, lang, source, text_key and the counts of every document."""
    documents = _with_key(documents)
    kept = list(IDENTITY)
    names = [*COUNTS, "n_lines", "n_upper"]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in steps(batches):
            words = split_words(batch.column("text"))
            data, start, end = words.data, words.offsets[:-1], words.offsets[1:]
            lines, repeated = _lines(words)
            letters = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
            chars = np.zeros(len(start), np.int64)
            np.add.at(chars, words.doc, letters[words.end] - letters[words.start])
            counts = [words.counts(), chars, _sums(_SYMBOL[data], start, end), repeated, _repeated_words(words), lines, _sums(_UPPER[data], start, end)]
            yield pa.record_batch([*(batch.column(k) for k in kept), *(pa.array(x, pa.int64()) for x in counts)], [*kept, *names])

    schema = documents.select(*kept).schema
    for name in names:
        schema = schema.add(name, "long")
    return documents.select(*kept, "text").mapInArrow(count, schema)


def thresholds(measured: DataFrame) -> DataFrame:
    """Per language and source, the highest value of each rate that is kept."""
    sketches = measured.filter("n_words > 0").groupBy("lang", "source").agg(
        F.count("*").alias("documents"), *[F.kll_sketch_agg_double(F.expr(rate)).alias(name) for name, (rate, _) in RATES.items()]
    )
    sketches = stage(sketches, "quality-sketches")
    merged = [F.sum("documents").alias("documents"), *[F.kll_merge_agg_double(name).alias(name) for name in RATES]]
    by_lang = sketches.groupBy("lang").agg(*merged)
    overall = sketches.agg(*merged)

    def limits(table: DataFrame, prefix: str) -> DataFrame:
        out = [F.col("documents").alias(f"{prefix}_documents")]
        for name, (_, least) in RATES.items():
            lower, middle = (F.kll_sketch_get_quantile_double(name, F.lit(q)) for q in (0.25, 0.5))
            out.append((middle + F.greatest((middle - lower) * SPREADS, F.lit(least))).alias(f"{prefix}_{name}"))
        return table.select(*[c for c in ("lang", "source") if c in table.columns], *out)

    own, lang, everything = limits(sketches, "own"), limits(by_lang, "lang").withColumnRenamed("lang", "_lang"), limits(overall, "all")
    # One row for all documents, one per language: both small.
    joined = own.join(lang, F.col("lang").eqNullSafe(F.col("_lang"))).join(F.broadcast(everything))

    def lowest(name: str) -> Column:
        """The least of the limits that apply; a group or language with few documents has none."""
        own, lang = (F.when(F.col(f"{prefix}_documents") >= LEAST_DOCUMENTS, F.col(f"{prefix}_{name}")) for prefix in ("own", "lang"))
        overall = F.col(f"all_{name}")
        return F.coalesce(F.least(own, lang), overall) if name in WRITTEN else F.least(own, lang, overall)

    return joined.select(F.col("lang").alias("_lang"), F.col("source").alias("_source"), *[lowest(n).alias(f"most_{n}") for n in RATES])


def _verdicts(documents: DataFrame, base_rule: str) -> DataFrame:
    """What identifies each document, its counts and its verdict."""
    measured = stage(measure(documents), "quality-counts")
    failed = F.expr(base_rule)
    same = F.col("lang").eqNullSafe(F.col("_lang")) & F.col("source").eqNullSafe(F.col("_source"))
    usual = F.lit(True)
    for name, (rate, _) in RATES.items():
        usual = usual & F.coalesce(F.expr(rate) <= F.col(f"most_{name}"), F.lit(True))
    verdict = F.when(failed, F.lit(False)).otherwise(usual)
    return measured.join(thresholds(measured), same, "left").select(*IDENTITY, *COUNTS, failed.alias("base_failed"), verdict.alias("kept"))


def judge(documents: DataFrame, base_rule: str = BASE_RULE) -> DataFrame:
    """doc_id, the counts, ``base_failed`` and ``kept``, which is false for documents of unusual rates and where the base rule failed."""
    return _verdicts(documents, base_rule).select("doc_id", *COUNTS, "base_failed", "kept")


def keep(documents: DataFrame, base_rule: str = BASE_RULE) -> DataFrame:
    """The documents that the rules accept, each by its own verdict where several share a doc_id or have none."""
    rejected = _verdicts(documents, base_rule).filter("NOT kept").select(*[F.col(k).alias(f"_{k}") for k in IDENTITY]).distinct()
    same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in IDENTITY]
    return _with_key(documents).join(rejected, same, "left_anti").select(*documents.columns)


__all__ = ["BASE_RULE", "COUNTS", "RATES", "judge", "keep", "measure", "thresholds"]
