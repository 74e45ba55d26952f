"""Mixing of sources to target weights, by sampling whole documents.

A corpus has sources of very different sizes. A mix gives each source a share
of its own: some sources are then taken in part, others several times over.
How often a document is due, say 2.3 times, splits into whole copies, which it
gets for certain, and a remainder, here 0.3, which is its chance of one more.

Those chances are settled by Pareto order sampling: each document draws a
random number, its odds are divided by the odds of the document's chance, and
the documents with the least quotients are taken until the source's target in
words is met. Chances may so differ between documents, while the size of the
sample is fixed. The longest documents go first, and each group of shorter ones
makes up what those before left over or overdrew, so that a source comes near
its target even if a few documents hold much of it.

A source is never sorted as a whole. Its quotients are counted in bins, about
as many as the square root of its number of documents, and only the bin where
the target is met is looked at document by document.

Definitions for odd rows: a null text has no words; documents without a source
are a source of their own, which comes last; null ids are allowed; rows that
repeat both id and text share their fate. An empty table gives an empty result.
Random numbers come from a hash of id and text, so reruns agree.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airfield_analytics.llm.components import broadcast_if_small, checkpointed, stored

#: Documents are sampled in groups, by the share of their source that they hold: above the first, the second, the rest.
SHARES = (1 / 8, 1 / 64)


def word_count(text: str = "text") -> Column:
    """How many words a text has; they end at white space."""
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(r"[^\x20\x09-\x0D]+")).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], most_copies: int) -> DataFrame:
    """Adds to ``source, source_size`` each source's ``target`` in words.

    Sources by code point, null last, weigh as ``weights`` say, over and over.
    They share the size of them all, but none gets more than ``most_copies``
    times its own; what is over goes to the others by weight.
    """
    # One row per source: small enough for windows over all of them.
    order = Window.orderBy(F.col("source").asc_nulls_last())
    place = F.row_number().over(order) - 1
    full = F.col("source_size") * most_copies
    by_fill = Window.orderBy(full / F.col("weight"), F.col("source").asc_nulls_last())
    before, onward = by_fill.rowsBetween(Window.unboundedPreceding, -1), by_fill.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    # The level is what a weight of 1 gets. While sources that are full come
    # first, it rises from one source to the next; from then on it falls.
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum(full).over(before), F.lit(0))) / F.sum("weight").over(onward)
    return (
        sizes.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place % len(weights) + 1).cast("int")))
        .withColumn("level", level)
        .withColumn("level", F.max("level").over(everything))
        .withColumn("target", F.least(full.cast("double"), F.col("level") * F.col("weight")))
        .drop("weight", "level")
    )


def _cuts(docs: DataFrame, budgets: DataFrame) -> DataFrame:
    """Where to stop in each source's ``order`` so that the words taken come nearest its ``budget``.

    Returns ``source_key, cut_bin, cut, words``: documents in earlier bins,
    and those of this bin up to ``cut``, are taken; ``words`` is their total.
    """
    bins = docs.groupBy("source_key", "bin").agg(F.sum("size").alias("size"))
    up_to = Window.partitionBy("source_key").orderBy("bin")
    met = checkpointed(
        bins.withColumn("end", F.sum("size").over(up_to))
        .join(broadcast_if_small(budgets), "source_key")
        .groupBy("source_key", "budget")
        .agg(
            F.min(F.when(F.col("end") > F.col("budget"), F.struct("bin", (F.col("end") - F.col("size")).alias("before")))).alias("at"),
            F.max(F.struct("bin", F.col("end").alias("before"))).alias("all"),
        )
        .select(
            "source_key", "budget", F.coalesce("at.bin", F.col("all.bin") + 1).alias("cut_bin"),
            F.coalesce("at.before", "all.before").alias("before"),
        )
    )
    inside = (
        docs.join(broadcast_if_small(met), "source_key").where("bin = cut_bin")
        .groupBy("source_key", "cut_bin", "before", "budget", "order").agg(F.sum("size").alias("size"))
        .withColumn("words", F.col("before") + F.sum("size").over(Window.partitionBy("source_key").orderBy("order")))
    )
    none = met.select("source_key", "cut_bin", "budget", F.lit(-1.0).alias("order"), F.col("before").alias("words"))
    return checkpointed(
        inside.select(none.columns).union(none)
        .groupBy("source_key", "cut_bin")
        .agg(F.min(F.struct(F.abs(F.col("words") - F.col("budget")).alias("off"), "order", "words")).alias("best"))
        .select("source_key", "cut_bin", F.col("best.order").alias("cut"), F.col("best.words").alias("words"))
    )


def mix_sources(
    documents: DataFrame, weights: Sequence[float] = (1, 2, 3), most_copies: int = 3, preference: str | None = None
) -> DataFrame:
    """How often each document goes into the mix.

    ``documents`` has ``doc_id``, ``text`` and ``source``; targets are those of
    ``source_targets``. ``preference`` may name a column of positive numbers:
    a document with twice the number is due twice as often as others of its
    source (null counts as 1). No document is taken more than ``most_copies``
    times.

    Returns ``doc_id``, ``source``, ``size`` (words), ``source_size``,
    ``target`` (of the source), ``copies`` and ``taken`` (words).
    """
    liked = F.coalesce(F.col(preference).cast("double"), F.lit(1.0)) if preference else F.lit(1.0)
    drawn = F.xxhash64("doc_id", "text", F.lit("mix"))
    docs = stored(
        documents.select(
            "doc_id", "source", F.xxhash64(F.col("source").isNull(), "source").alias("source_key"),
            word_count().alias("size"), liked.alias("liked"),
            ((F.shiftrightunsigned(drawn, 11) + 0.5) / float(1 << 53)).alias("random"),
        )
    )
    sizes = docs.groupBy("source_key", "source").agg(
        F.sum("size").alias("source_size"), F.sum(F.col("size") * F.col("liked")).alias("liked_size"), F.count("*").alias("n")
    )
    sources = broadcast_if_small(checkpointed(source_targets(sizes, weights, most_copies)))
    due = F.coalesce(F.least(F.lit(float(most_copies)), F.try_divide(F.col("target") * F.col("liked"), F.col("liked_size"))), F.lit(0.0))
    chance, odds = F.col("due") - F.floor("due"), F.col("random") / (1 - F.col("random"))
    quotient = odds * (1 - chance) / chance
    ranked = (
        docs.join(sources.drop("source"), "source_key")
        .withColumn("due", due)
        .withColumn("whole", F.floor("due"))
        # From 0 to 1 in the order of the quotients; no chance puts a document last.
        .withColumn("order", F.when(chance > 0, quotient / (1 + quotient)).otherwise(1.0))
        .withColumn("bin", F.floor(F.col("order") * F.ceil(F.sqrt("n"))))
        .withColumn("tier", sum(((F.col("size") <= F.col("source_size") * share).cast("int") for share in SHARES), F.lit(0)))
    )
    open_ = ranked.where("order < 1")
    expected = checkpointed(
        ranked.groupBy("source_key", "tier").agg(F.sum((F.col("due") - F.col("whole")) * F.col("size")).alias("budget"))
    )
    left = checkpointed(
        ranked.groupBy("source_key").agg((F.first("target") - F.sum(F.col("due") * F.col("size"))).alias("left"))
    )
    cuts = None
    for tier in range(len(SHARES) + 1):
        budgets = checkpointed(
            expected.where(F.col("tier") == tier).join(left, "source_key", "right")
            .select("source_key", (F.coalesce("budget", F.lit(0.0)) + F.col("left")).alias("budget"))
        )
        found = _cuts(open_.where(F.col("tier") == tier), budgets)
        left = budgets.join(found, "source_key", "left").select(
            "source_key", (F.col("budget") - F.coalesce("words", F.lit(0))).alias("left")
        )
        found = found.select("source_key", F.lit(tier).alias("tier"), "cut_bin", "cut")
        cuts = found if cuts is None else cuts.union(found)
    cuts = checkpointed(cuts)
    more = (F.col("order") < 1) & ((F.col("bin") < F.col("cut_bin")) | ((F.col("bin") == F.col("cut_bin")) & (F.col("order") <= F.col("cut"))))
    copies = F.col("whole") + F.coalesce(more, F.lit(False)).cast("long")
    return ranked.join(broadcast_if_small(cuts), ["source_key", "tier"], "left").select(
        "doc_id", "source", "size", "source_size", "target", copies.alias("copies"), (copies * F.col("size")).alias("taken")
    )
