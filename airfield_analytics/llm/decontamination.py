"""Benchmark items in training documents, found by winnowing.

A document is contaminated where ten of its words in a row (a window) also
stand in a row in a benchmark item. Comparing every window of a corpus would
be slow, so both sides are winnowed first: of each seven neighbouring
four-word hashes, which span ten words, only the least is kept as a
fingerprint. Equal windows keep equal fingerprints, so every document that
shares a window shares a fingerprint. Only those documents are then compared
window by window, which extends each hit to its full length.

All of it is built from Spark's own functions.

Definitions for odd rows: a null text has no words. An item of fewer than ten
words is one window of its own length; an item without words matches nothing.
Rows that repeat both ``doc_id`` and text are one document with one result
row each. Empty tables are fine on either side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airfield_analytics.llm.components import broadcast_if_small, checkpointed

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words(text: Column) -> Column:
    """Runs of letters, digits and characters beyond ASCII, with A-Z lower-cased."""
    text = F.coalesce(text, F.lit(""))
    # lower() is much faster, and the same where all letters are ASCII.
    ascii_only = F.length(text) == F.octet_length(text)
    folded = F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, _UPPER, _UPPER.lower()))
    return F.array_remove(F.split(folded, _BETWEEN_WORDS), "")


def _positions(n: Column) -> Column:
    """``1 .. n``, or nothing if ``n`` is below 1."""
    return F.when(n > 0, F.sequence(F.lit(1), n)).otherwise(F.array().cast("array<int>"))


def _window_hashes(length: int) -> Column:
    """The hash of every ``length`` words in a row of column ``words``."""
    return F.transform(
        _positions(F.size("words") - (length - 1)),
        lambda i: F.xxhash64(F.slice("words", i, length), F.lit(length)),
    )


def _windows(length: int) -> Column:
    """First word (from 0), length and hash of every window."""
    return F.transform(
        _window_hashes(length),
        lambda h, i: F.struct(i.alias("first"), F.lit(length).alias("n"), h.alias("hash")),
    )


def _fingerprinted(texts: DataFrame, window: int, gram: int) -> DataFrame:
    """Adds ``prints``: the distinct least hashes of ``gram`` words in each window."""
    span = window - gram + 1
    grams = F.transform(
        _positions(F.size("words") - (gram - 1)),
        lambda i: F.xxhash64(*[F.get("words", i + (j - 1)) for j in range(gram)]),
    )
    least = F.transform(
        _positions(F.size("grams") - (span - 1)), lambda i: F.array_min(F.slice("grams", i, span))
    )
    return texts.withColumn("grams", grams).withColumn("prints", F.array_distinct(least)).drop("grams")


def find_benchmark_text(
    documents: DataFrame, benchmark: DataFrame, window: int = 10, gram: int = 4
) -> DataFrame:
    """What each document shares with the benchmark items.

    ``documents`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id``
    and ``text``. Returns ``doc_id``, ``n_words``, ``n_hit`` (words that lie
    in a shared window) and ``items`` (the sorted ids, as text, of the items
    it shares a window with).
    """
    items = checkpointed(
        benchmark.select(F.col("item_id").cast("string").alias("item_id"), words(F.col("text")).alias("words"))
        .where("size(words) > 0")
    )
    short = [r["n"] for r in items.select(F.size("words").alias("n")).where(F.col("n") < window).distinct().collect()]
    lengths = [*sorted(short), window]  # at most ``window`` different ones
    own = F.when(F.size("words") < window, F.size("words")).otherwise(F.lit(window))
    targets = checkpointed(
        items.select("item_id", F.explode(F.coalesce(
            *[F.when(own == n, _window_hashes(n)) for n in lengths]
        )).alias("hash")).distinct()
    )

    texts = documents.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("text_key"))
    worded = texts.select("text_key", words(F.col("text")).alias("words"))
    # Short items have no fingerprint: their only window stands for them.
    prints = F.concat("prints", *[_window_hashes(n) for n in sorted(short)])
    wanted = _fingerprinted(items, window, gram).select(F.explode("prints").alias("print"))
    wanted = wanted.union(targets.select("hash")) if short else wanted
    wanted = checkpointed(wanted.distinct())
    suspects = checkpointed(
        _fingerprinted(worded, window, gram)
        .select("text_key", F.explode(prints).alias("print"))
        .join(broadcast_if_small(wanted), "print", "left_semi")
        .select("text_key").distinct()
    )

    windows = texts.join(broadcast_if_small(suspects), "text_key", "left_semi").select(
        "text_key", words(F.col("text")).alias("words")
    ).select(
        "text_key",
        F.explode(F.concat(*[_windows(n) for n in lengths])).alias("w"),
    ).select("text_key", "w.*")
    known = checkpointed(targets.select("hash").distinct())
    hits = checkpointed(windows.join(broadcast_if_small(known), "hash", "left_semi"))
    covered = hits.groupBy("text_key").agg(
        F.size(F.array_distinct(F.flatten(F.transform(
            F.collect_set(F.struct("first", "n")), lambda w: F.sequence(w["first"], w["first"] + w["n"] - 1)
        )))).alias("n_hit")
    )
    shared = (
        hits.select("text_key", "hash").distinct().join(targets, "hash")
        .groupBy("text_key").agg(F.sort_array(F.collect_set("item_id")).alias("items"))
    )
    found = checkpointed(covered.join(shared, "text_key", "left"))
    return (
        texts.select("doc_id", "text_key", F.size(words(F.col("text"))).alias("n_words"))
        .join(broadcast_if_small(found, F.size(F.coalesce("items", F.array().cast("array<string>"))) * 24 + 64), "text_key", "left")
        .select(
            "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
            F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        )
    )
