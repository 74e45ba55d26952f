"""Chat transcripts from logs that saved a conversation again after every turn.

Such a log holds a conversation many times, each time a little longer. Every
turn gets a hash of all turns up to it, so a saved conversation that is the
beginning of a longer one has the hash of one of the longer one's turns. Those
are dropped by an anti-join, equal ones are kept once, and what remains is
rendered as text.

Definitions for odd rows: a null role or text counts as empty; a conversation
is the turns that share a ``conv_id``, in the order of ``turn``, and rows
repeated within it count once. Rows without ``conv_id`` or ``turn`` belong to
no conversation and are left out. Equal turn numbers go by role, then text.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airfield_analytics.llm.components import checkpointed


def maximal_conversations(conversations: DataFrame) -> DataFrame:
    """The conversations that are no beginning of another: ``conv_id, turns``.

    Of equal conversations the one with the smallest ``conv_id`` stays.
    ``turns`` is the sorted list of ``turn``, ``role`` and ``text``.
    """
    turns = (
        conversations.where("conv_id is not null and turn is not null")
        .select(
            "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
        )
        .distinct()
    )
    # A turn's place in its conversation is part of its hash, so sums of
    # hashes tell sequences apart. Two sums make a chance match impossible in
    # practice.
    in_order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, 0)
    hashed = (
        turns.withColumn("place", F.row_number().over(in_order))
        .withColumn("a", F.xxhash64("place", "role", "text").cast("decimal(20,0)"))
        .withColumn("b", F.xxhash64("text", "place", "role").cast("decimal(20,0)"))
        .select(
            "conv_id", "place", F.sum("a").over(so_far).alias("a"), F.sum("b").over(so_far).alias("b"),
            (F.lead("place").over(in_order)).isNull().alias("last"),
        )
    )
    prefixes = checkpointed(
        hashed.groupBy("place", "a", "b").agg(
            F.min(F.when(F.col("last"), F.col("conv_id"))).alias("conv_id"), F.min("last").alias("always_last")
        )
    )
    # Where some conversation goes on after these turns, those that end here
    # are beginnings of it.
    longer = prefixes.where("not always_last").select("place", "a", "b")
    whole = prefixes.where("conv_id is not null").join(longer, ["place", "a", "b"], "left_anti").select("conv_id")
    return (
        turns.join(whole, "conv_id", "left_semi")
        .groupBy("conv_id")
        .agg(F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("turns"))
    )


def _without_markers(text: Column, markers: tuple[str, ...]) -> Column:
    """``text`` without the markers; those that their removal would put together are broken by a space."""
    for marker in markers:
        text = F.replace(text, F.lit(marker))
    for marker in markers:
        text = F.regexp_replace(text, f"({re.escape(marker[0])})(?={re.escape(marker[1:])})", "$1 ")
    return text


def render_chats(
    conversations: DataFrame, begin: str = "<|im_start|>", end: str = "<|im_end|>"
) -> DataFrame:
    """One training text for each maximal conversation.

    Returns ``conv_id``, ``n_turns`` and ``chat``, in which every turn reads
    ``<begin>role``, a line break, its text, ``<end>`` and a line break.
    Markers that stand in a role or text are taken out of it, so only those
    written here begin and end a turn. A marker has two characters or more and
    no white space.
    """
    if any(len(m) < 2 or re.search(r"\s", m) for m in (begin, end)):
        raise ValueError("a marker needs two characters or more and no white space")
    clean = lambda c: _without_markers(c, (begin, end))
    return maximal_conversations(conversations).select(
        "conv_id",
        F.size("turns").alias("n_turns"),
        F.array_join(
            F.transform(
                "turns",
                lambda t: F.concat(F.lit(begin), clean(t["role"]), F.lit("\n"), clean(t["text"]), F.lit(end + "\n")),
            ),
            "",
        ).alias("chat"),
    )
