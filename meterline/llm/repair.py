"""Repair conversations whose turns are missing, empty, repeated, cut short or out of order.

A sound conversation is empty, or turns of user and assistant in pairs, perhaps after one
system turn.  Four edits lead there, at a cost: keep a turn (K, free), give it to the user
or the assistant (R), delete it (D), or insert an empty turn (I).  Blank and repeated turns
must go; a turn that stops in mid-sentence may stay at a price.  Of the cheapest lists of
edits, written as their initials, the least in ASCII order is taken.

What a conversation needs depends only on its signature: the role and fault of each turn.
Signatures are sorted from the end, so those with a common ending stand together, and all
endings form an automaton that shares its suffixes.  Each ending is a node, which holds
for every state of the role grammar the cost from there on and the edit that starts the best
list; a task keeps the nodes of one signature at a time.  Since the edit and the state
fix the next state, the least letter among equal costs also starts the least list.

Turns are taken in order of ``turn``, null first, then role and text.  A null role or text is
empty, and a blank turn is one without a word.  A conversation without turns needs no edits.
Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterline.llm.staging import stage

REROLE, DELETE, INSERT, CUT_SHORT = 1, 2, 5, 5
#: The grammar's states: nothing yet, after a system turn, after the user, after the assistant.  In
#: each of them one role can be added by an edit, which leads to one next state.
WANTED, AFTER = "uuau", (2, 2, 3, 2)
SYSTEM = 1
#: Costs at the end of a conversation, and the edit there; a stop needs none.
END = (0, 2 * INSERT, INSERT, 0), ".II."


@lru_cache(maxsize=100_000)
def node(symbol: str, costs: tuple[int, ...]) -> tuple[tuple[int, ...], str]:
    """Costs and first edits, by grammar state, of the ending that begins with ``symbol`` and goes on at ``costs``.

    A symbol is the initial of a role, ``o`` for any other, as a capital for a turn that is
    cut short; ``x`` is a turn that must go.
    """
    best = []
    for state in range(4):
        options = [(DELETE + costs[state], "D")]
        if symbol != "x":
            price, role = CUT_SHORT * symbol.isupper(), symbol.lower()
            options.append((REROLE + price + costs[AFTER[state]], "R"))
            if role == WANTED[state]:
                options.append((price + costs[AFTER[state]], "K"))
            elif role == "s" and state == 0:
                options.append((price + costs[SYSTEM], "K"))
        best.append(min(options))
    for _ in range(3):  # a fourth insertion in a row would lead back to a state met before
        best = [min(best[state], (INSERT + best[AFTER[state]][0], "I")) for state in range(4)]
    return tuple(cost for cost, _ in best), "".join(edit for _, edit in best)


class Endings:
    """The automaton's nodes along one signature, kept as far as the next one shares its ending."""

    def __init__(self) -> None:
        self.signature = ""
        #: By length of the ending: what its costs have in common, the rest of them, and the edits.
        self.nodes = [(0, *END)]

    def enter(self, signature: str) -> None:
        """Add the nodes of a signature, given from its end."""
        shared, most = 0, min(len(signature), len(self.signature))
        while shared < most and signature[shared] == self.signature[shared]:
            shared += 1
        del self.nodes[shared + 1 :]
        for symbol in signature[shared:]:
            common, costs, _ = self.nodes[-1]
            costs, edits = node(symbol, costs)
            least = min(costs)
            self.nodes.append((common + least, tuple(c - least for c in costs), edits))
        self.signature = signature

    def repair(self) -> tuple[int, str, str, list[int | None]]:
        """Cost, edits, the role that each edit leaves (``-`` for none), and the number of the turn that it is for."""
        left, state, edits, roles, turns = len(self.signature), 0, [], [], []
        cost = self.nodes[left][0] + self.nodes[left][1][0]
        while (edit := self.nodes[left][2][state]) != ".":
            edits.append(edit)
            turns.append(None if edit == "I" else len(self.signature) - left + 1)
            if edit == "K" and self.signature[left - 1] in "sS":
                roles.append("s")
                state = SYSTEM
            elif edit == "D":
                roles.append("-")
            else:
                roles.append(WANTED[state])
                state = AFTER[state]
            left -= edit != "I"
        return cost, "".join(edits), "".join(roles), turns


def _solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    endings, found = Endings(), None
    for batch in batches:
        rows = []
        for signature in batch.column("ending").to_pylist():
            if found is None or signature != endings.signature:
                endings.enter(signature)
                found = endings.repair()
            rows.append(found)
        cost, audit, roles, turns = zip(*rows, strict=True) if rows else ([], [], [], [])
        added = [pa.array(cost, pa.int64()), pa.array(audit, pa.string()), pa.array(roles, pa.string()), pa.array(turns, pa.list_(pa.int32()))]
        kept = batch.drop_columns(["ending"])
        yield pa.record_batch([*kept.columns, *added], [*kept.schema.names, "cost", "audit", "roles", "turns"])


def find_faults(conversations: DataFrame) -> DataFrame:
    """One row per turn: conv_id, number, turn, role, text, ``fault`` (blank, duplicate, truncated or null) and ``illegal``.

    A turn is a duplicate if an earlier one has its role and text; it is illegal if its role may not follow the one before.
    """
    text = F.coalesce("text", F.lit(""))
    rows = conversations.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), text.alias("text"))
    order = [F.asc_nulls_first("turn"), "role", "text"]
    inside = Window.partitionBy("conv_id").orderBy(*order)
    copies = Window.partitionBy("conv_id", "role", F.md5("text")).orderBy(F.asc_nulls_first("turn"))
    pair = F.concat(F.substr(F.lag("role").over(inside), F.lit(1), F.lit(1)), F.substr("role", F.lit(1), F.lit(1)))
    fault = (
        F.when(~F.col("text").rlike(r"[^\x20\x09-\x0D]"), "blank")
        .when(F.col("_copy") > 1, "duplicate")
        .when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*+\z"), "truncated")
    )
    marked = rows.withColumn("_copy", F.row_number().over(copies))
    new_turn = F.col("turn").isNotNull() & ~F.col("turn").eqNullSafe(F.lag("turn").over(inside))
    return marked.select("conv_id", F.row_number().over(inside).alias("number"), "turn", "role", "text", fault.alias("fault"), F.coalesce(~pair.isin("su", "ua", "au"), F.lit(False)).alias("illegal"), new_turn.alias("new_turn"))


def plan_repairs(turns: DataFrame) -> DataFrame:
    """Per conversation of ``find_faults``: counts of its faults, and the cheapest repair.

    ``gaps`` counts the turn numbers missing between the first and the last.  ``audit`` lists the edits; ``roles`` and
    ``turns`` say for each which role it leaves and which turn it is for.
    """
    initial = F.substr("role", F.lit(1), F.lit(1))
    role = F.when(initial.isin("s", "u", "a"), initial).otherwise("o")
    symbol = F.when(F.col("fault").isin("blank", "duplicate"), "x").when(F.col("fault") == "truncated", F.upper(role)).otherwise(role)
    count = lambda fault: F.count_if(F.col("fault") == fault).alias(fault)
    gaps = F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_if("new_turn"), F.lit(0)).cast("long")
    # Numbered from the end, the symbols sort into the reversed signature.
    symbols = F.array_sort(F.collect_list(F.struct((-F.col("number")).alias("place"), symbol.alias("symbol"))))
    signature = F.array_join(F.transform(symbols, lambda s: s["symbol"]), "")
    found = turns.groupBy("conv_id").agg(gaps.alias("gaps"), *map(count, ("blank", "duplicate", "truncated")), F.count_if("illegal").alias("illegal"), signature.alias("ending"))
    parts = int(turns.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # The id splits a signature that a large part of all conversations have.
    ordered = found.repartitionByRange(parts, "ending", "conv_id").sortWithinPartitions("ending")
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in found.schema if f.name != "ending")
    return ordered.mapInArrow(_solve, f"{schema}, cost long, audit string, roles string, turns array<int>")


def apply_repairs(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """The repaired turns: conv_id, ``place``, role and text.  An inserted turn has an empty text."""
    edits = plans.select("conv_id", F.posexplode(F.arrays_zip(F.split("audit", "").alias("edit"), F.split("roles", "").alias("role"), F.col("turns").alias("number"))).alias("place", "e"))
    left = edits.select(F.col("conv_id").alias("_conv"), "place", F.col("e.edit").alias("edit"), F.col("e.role").alias("_role"), F.col("e.number").alias("_number")).filter("edit <> 'D'")
    given = F.when(F.col("_role") == "u", "user").otherwise("assistant")
    joined = left.join(turns.select("conv_id", "number", "role", "text"), F.col("_conv").eqNullSafe(F.col("conv_id")) & (F.col("_number") == F.col("number")), "left")
    return joined.select(F.col("_conv").alias("conv_id"), "place", F.when(F.col("edit") == "K", F.col("role")).otherwise(given).alias("role"), F.coalesce("text", F.lit("")).alias("text"))


def repair_conversations(conversations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Plans by conversation (see :func:`plan_repairs`) and the repaired turns (see :func:`apply_repairs`)."""
    turns = stage(find_faults(conversations), "turns")
    plans = stage(plan_repairs(turns), "repairs")
    return plans, apply_repairs(turns, plans)


def repair_digests(conversations: DataFrame, conv_ids: DataFrame) -> DataFrame:
    """Faults, repair and checksum of the repaired turns for each of ``conv_ids``, also those without turns."""
    plans, repaired = repair_conversations(conversations)
    lines = F.array_sort(F.collect_list(F.struct("place", F.concat("role", F.lit(":"), "text").alias("line"))))
    whole = repaired.groupBy(F.col("conv_id").alias("_repaired")).agg(F.array_join(F.transform(lines, lambda x: x["line"]), "\n").alias("whole"))
    planned = plans.withColumnRenamed("conv_id", "_planned")
    every = conv_ids.select("conv_id").distinct()
    joined = every.join(planned, F.col("conv_id").eqNullSafe(F.col("_planned")), "left").join(whole, F.col("conv_id").eqNullSafe(F.col("_repaired")), "left")
    number = lambda name: F.coalesce(name, F.lit(0)).cast("long").alias(name)
    text = lambda name: F.coalesce(name, F.lit(""))
    return joined.select("conv_id", *map(number, ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")), text("audit").alias("audit"), F.sha2(text("whole"), 256).alias("repaired_sha256"))


__all__ = ["Endings", "apply_repairs", "find_faults", "plan_repairs", "repair_conversations", "repair_digests"]
