"""Format the best branches of reply trees as training conversations.

A message names the message it replies to.  Self-joins double the distance that
each message looks up its tree, so a branch of a thousand messages takes ten joins.
The branches of a tree are ranked by the sum of their messages' scores, and the best
ones become conversations.

In the formatted text, control strings mark the turns.  Where a message itself holds
the start of one, a backslash goes into it, which reading takes out again.  A loss
mask lists the spans of the assistant's texts.

A null text or role is empty.  A message whose parent is missing starts a tree;
messages that reply to each other in a circle belong to none and are left out.
Repeated rows of a conversation by turns are turns of their own, and rows without a
conv_id form one conversation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterline.llm.staging import stage

START, END = "<|im_start|>", "<|im_end|>\n"
LEARNED_ROLE = "assistant"


def threads(conversations: DataFrame) -> DataFrame:
    """Messages of conversations that are stored by turn: each replies to the one before it.  A null turn comes last."""
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_last("turn"), "role", "text")
    numbered = conversations.select("conv_id", "role", "text", F.row_number().over(order).alias("_n"))
    name = lambda n: F.concat(F.coalesce(F.col("conv_id").cast("string"), F.lit("")), F.lit(":"), n.cast("string"))
    parent = F.when(F.col("_n") > 1, name(F.col("_n") - 1))
    return numbered.select(name(F.col("_n")).alias("message_id"), parent.alias("parent_id"), "role", "text", F.lit(1.0).alias("score"), "conv_id")


def best_branches(messages: DataFrame, branches: int = 1) -> DataFrame:
    """Messages of each tree's best branches: root, leaf, message_id and distance from the leaf."""
    nodes = stage(messages.select("message_id", "parent_id", F.coalesce("score", F.lit(0.0)).alias("score")), "messages")
    known = nodes.select(F.col("message_id").alias("_known"))
    jumps = [stage(
        nodes.join(known, F.col("parent_id") == F.col("_known"), "left").select(F.col("message_id").alias("id"), F.col("_known").alias("up"), F.col("message_id").alias("top"), "score"), "jumps"
    )]
    most = nodes.count()
    while (1 << len(jumps)) <= 2 * most and not jumps[-1].filter("up IS NOT NULL").isEmpty():
        last = jumps[-1]
        above = last.select(F.col("id").alias("_id"), F.col("up").alias("_up"), F.col("top").alias("_top"), F.col("score").alias("_score"))
        # Messages that have reached their root need no further join.
        joined = last.filter("up IS NOT NULL").join(above, F.col("up") == F.col("_id"))
        farther = joined.select("id", F.col("_up").alias("up"), F.col("_top").alias("top"), (F.col("score") + F.col("_score")).alias("score"))
        jumps.append(stage(farther.union(last.filter("up IS NULL")), "jumps"))
    parents = jumps[0].filter("up IS NOT NULL").select(F.col("up").alias("_up")).distinct()
    leaves = jumps[-1].filter("up IS NULL").join(parents, F.col("id") == F.col("_up"), "left_anti")
    rank = F.row_number().over(Window.partitionBy("top").orderBy(F.desc("score"), "id"))
    path = leaves.withColumn("rank", rank).filter(F.col("rank") <= branches).select(F.col("top").alias("root"), F.col("id").alias("leaf"), F.col("id").alias("message_id"), F.lit(0).alias("distance"))
    for level, jump in reversed(list(enumerate(jumps[:-1] or jumps))):
        higher = path.join(jump.filter("up IS NOT NULL").select("id", "up"), F.col("message_id") == F.col("id"))
        path = stage(path.union(higher.select("root", "leaf", "up", F.col("distance") + F.lit(1 << level))), "branches")
    return path


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def _role(role: Column) -> Column:
    """A role as it stands in a turn's first line."""
    return F.replace(F.replace(escape(role), F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A"))


def format_branches(messages: DataFrame, branches: int = 1) -> DataFrame:
    """One row per chosen branch: root, leaf, ``formatted``, and ``loss``, the spans (start, end) under the loss mask, in characters."""
    chosen = best_branches(messages, branches).withColumnRenamed("message_id", "_id")
    turn = F.struct((-F.col("distance")).alias("place"), F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    texts = messages.join(chosen, F.col("message_id") == F.col("_id")).groupBy("root", "leaf").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    written = texts.withColumn("turns", F.transform("turns", lambda t: F.struct(
        F.concat(F.lit(START), _role(t["role"]), F.lit("\n")).alias("head"), escape(t["text"]).alias("body"), (t["role"] == LEARNED_ROLE).alias("learned")
    )))
    size = lambda t: F.length(t["head"]) + F.length(t["body"]) + len(END)
    begin = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans"))

    def mask(state: Column, t: Column) -> Column:
        start = state["at"] + F.length(t["head"])
        own = F.array(F.struct(start.alias("start"), (start + F.length(t["body"])).alias("end")))
        return F.struct((state["at"] + size(t)).alias("at"), F.when(t["learned"], F.concat(state["spans"], own)).otherwise(state["spans"]).alias("spans"))

    text = F.array_join(F.transform("turns", lambda t: F.concat(t["head"], t["body"], F.lit(END))), "")
    return written.select("root", "leaf", text.alias("formatted"), F.aggregate("turns", begin, mask, lambda s: s["spans"]).alias("loss"))


def read_turns(formatted: Column) -> Column:
    """The turns (role, text) of a formatted conversation."""
    parts = F.split(formatted, r"<\|im_end\|>\n", -1)

    def turn(part: Column) -> Column:
        head = F.substring_index(part, "\n", 1)
        role = F.replace(F.replace(F.substr(head, F.lit(len(START) + 1)), F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%"))
        return F.struct(unescape(role).alias("role"), unescape(F.substr(part, F.length(head) + 2)).alias("text"))

    return F.transform(F.slice(parts, F.lit(1), F.size(parts) - 1), turn)


def read_loss(formatted: Column, loss: Column) -> Column:
    """All text under the loss mask, as it was before formatting."""
    return F.array_join(F.transform(loss, lambda s: unescape(F.substr(formatted, s["start"] + 1, s["end"] - s["start"]))), "")


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format conversations stored by turn, read them back, and return counts and checksums of what was read."""
    messages = threads(conversations)
    formatted = format_branches(messages, branches=1)
    conv_id = F.nullif(F.regexp_replace("root", ":[0-9]+$", ""), F.lit("")).cast(conversations.schema["conv_id"].dataType)
    read = formatted.select(conv_id.alias("conv_id"), read_turns(F.col("formatted")).alias("turns"), read_loss(F.col("formatted"), F.col("loss")).alias("learned"), F.length("formatted").cast("long").alias("formatted_chars"))
    whole = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(whole, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"), "formatted_chars",
    )


__all__ = ["best_branches", "conversation_digests", "escape", "format_branches", "read_loss", "read_turns", "threads", "unescape"]
