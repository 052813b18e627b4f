"""Mix sources to target weights along a curriculum that changes over training time.

Each source has a weight schedule: knots (time, weight) with time from 0 to 1,
linear in between.  The integral of the schedule is the source's share of the
token budget; its running integral says how many of the source's tokens are due
by a given time.  Documents of a source queue in a seeded random order, again and
again until the source's budget is met, and the time at which a document's turn
is due is its training position.

Texts that are null or empty have size 0 and are never taken.  Repeated rows are
documents of their own.  A null source is a source like any other, last in order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterline.llm.staging import blocks_for, running_total, stage
from meterline.llm.words import WORD

#: A source's weight over training time: (time, weight) knots, time from 0 to 1.
Schedule = Sequence[tuple[float, float]]


def source_key(source: Column) -> Column:
    """A key without nulls that sorts sources by code point, null last."""
    return F.when(source.isNull(), F.lit("1")).otherwise(F.concat(F.lit("0"), source.cast("string")))


def _segments(schedule: Schedule) -> list[tuple[float, ...]]:
    """Per segment of a schedule: time and share of the integral at its start, its length, first weight and slope over that, share at its end."""
    knots = sorted(schedule)
    area = sum((b[0] - a[0]) * (a[1] + b[1]) / 2 for a, b in zip(knots, knots[1:], strict=False))
    out, share = [], 0.0
    for (t0, w0), (t1, w1) in zip(knots, knots[1:], strict=False):
        part = (t1 - t0) * (w0 + w1) / 2 / area
        if part > 0:
            out.append((t0, share, t1 - t0, w0 / area, (w1 - w0) / (t1 - t0) / area, share + part))
            share += part
    return out


def schedule_weight(schedule: Schedule) -> float:
    """A schedule's integral, which is its source's weight in the mix."""
    knots = sorted(schedule)
    return sum((b[0] - a[0]) * (a[1] + b[1]) / 2 for a, b in zip(knots, knots[1:], strict=False))


def source_targets(totals: DataFrame, schedules: Sequence[Schedule], budget: float, most_repeats: float) -> DataFrame:
    """Token target of each source.

    ``totals`` has one row per source: key and source_size.  Sources take the
    schedules in turn, in key order, and share ``budget`` times all sizes by
    weight.  A target stops at ``most_repeats`` times its source's size, and what
    is left over goes to the others by weight.
    """
    weights = F.array(*[F.lit(float(schedule_weight(s))) for s in schedules])
    ordered = Window.orderBy("key")
    numbered = totals.withColumn("schedule", F.pmod(F.row_number().over(ordered) - 1, F.lit(len(schedules))).cast("int"))
    ranked = numbered.withColumn("weight", F.get(weights, F.col("schedule"))).withColumn("cap", F.col("source_size") * most_repeats)
    reached = F.coalesce(F.try_divide(F.col("cap"), F.col("weight")), F.lit(float("inf")))
    # Sources reach their caps in ascending order of cap per weight, so running sums give the level at which sharing stops.
    by_level = Window.orderBy(reached, "key")
    before, onward = by_level.rowsBetween(Window.unboundedPreceding, -1), by_level.rowsBetween(0, Window.unboundedFollowing)
    left = F.sum("source_size").over(Window.partitionBy()) * budget - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    level = F.try_divide(left, F.sum("weight").over(onward))
    levels = ranked.withColumn("level", level).withColumn("open", F.col("level") * F.col("weight") <= F.col("cap"))
    shared = F.min(F.when(F.col("open"), F.struct(reached, "key", "level"))).over(Window.partitionBy())["level"]
    return levels.withColumn("target", F.least("cap", F.coalesce(shared * F.col("weight"), F.col("cap")))).select("key", "source_size", "target", "schedule")


def _due(share: Column, schedule: Column, schedules: Sequence[Schedule]) -> Column:
    """The time by which ``share`` of a source's tokens is due: the inverse of its schedule's running integral."""
    due = F.lit(None).cast("double")
    for number, one in enumerate(schedules):
        own = F.lit(1.0)
        for t0, done, _, weight, slope, until in reversed(_segments(one)):
            rest = F.greatest(share - done, F.lit(0.0))
            root = F.sqrt(F.greatest(F.lit(weight * weight) + 2 * slope * rest, F.lit(0.0)))
            step = F.when(rest > 0, 2 * rest / (F.lit(weight) + root)).otherwise(0.0)
            own = F.when(share <= until, F.lit(t0) + step).otherwise(own)
        due = F.when(schedule == number, own).otherwise(due)
    return due


def mix_plan(documents: DataFrame, schedules: Sequence[Schedule], budget: float = 1.0, most_repeats: float = 2.0, seed: int = 0) -> DataFrame:
    """One row per document: its size in words, its source's size and target, its turns, and a hash of its text.

    ``turns`` lists (words, position): how many words each turn takes and when it
    is due, from 0 to 1.  A turn takes the whole document, except that the last
    turn of a source takes only the words that the target still lacks.
    """
    sized = stage(
        documents.select(
            "doc_id",
            F.xxhash64("text").alias("text_key"),
            source_key(F.col("source")).alias("key"),
            F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
            F.xxhash64("doc_id", "text", F.lit(seed)).alias("place"),
        ),
        "mix-sizes",
    )
    totals = sized.groupBy("key").agg(F.sum("size").alias("source_size"))
    targets = source_targets(totals, schedules, budget, most_repeats)
    queued = running_total(sized, "key", "place", "size", "size", "before", blocks_for(sized.count()), targets)
    whole = F.round("target").cast("long")

    def turn(k: Column) -> Column:
        start = k * F.col("source_size") + F.col("before")
        words = F.greatest(F.least(F.col("size"), whole - start), F.lit(0).cast("long"))
        return F.struct(words.alias("words"), _due(F.try_divide(start + words / 2, F.col("target")), F.col("schedule"), schedules).alias("position"))

    turns = F.filter(F.transform(F.sequence(F.lit(0), F.lit(int(-(-most_repeats // 1)) - 1)), turn), lambda t: t["words"] > 0)
    return queued.select("doc_id", "text_key", "size", "source_size", "target", F.when(F.col("size") > 0, turns).otherwise(F.filter(turns, lambda t: F.lit(False))).alias("turns"))


def first_words(text: Column, count: Column) -> Column:
    """The text up to the end of its ``count``-th word, white space kept."""
    return F.array_join(F.slice(F.split(text, r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])"), F.lit(1), count.cast("int")), "")


def mix_documents(documents: DataFrame, schedules: Sequence[Schedule], budget: float = 1.0, most_repeats: float = 2.0, seed: int = 0) -> DataFrame:
    """The documents in training order, each as often as the mix takes it, with their own columns.

    Documents whose turn never comes are left out.  Documents without a doc_id, or with
    one that others have too, are told apart by their texts.
    """
    plan = mix_plan(documents, schedules, budget, most_repeats, seed)
    turns = plan.filter(F.size("turns") > 0).groupBy(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key")).agg(F.max("size").alias("_size"), F.max("turns").alias("_turns"))
    taken = documents.join(turns, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.xxhash64("text") == F.col("_key"))).select(*documents.columns, "_size", F.explode("_turns").alias("_turn"))
    cut = F.when(F.col("_turn.words") < F.col("_size"), first_words(F.col("text"), F.col("_turn.words"))).otherwise(F.col("text"))
    return taken.withColumn("text", cut).orderBy("_turn.position", "doc_id").select(*documents.columns)


__all__ = ["Schedule", "first_words", "mix_documents", "mix_plan", "schedule_weight", "source_key", "source_targets"]
