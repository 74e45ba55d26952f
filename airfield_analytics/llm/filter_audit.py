"""What each text filter removes, in every order in which filters can run.

Filters overlap, so what one removes depends on those before it. Whether a
filter earns its place shows only over all orders: how much it removes in
each, how much it would have removed had others not been first, and what it
alone catches.

A document counts only by which filters it fails, a set out of 2**n, so Spark
reduces a corpus to the sizes of these sets. The rest is small matrices. One
holds 0 where a set contains a filter and infinity elsewhere, the other each
filter's place in each order. Their min-plus product, the least sum over all
filters, is the step that removes a set in an order, and the sizes are added
up at those steps.

Definitions for odd rows: a null text counts as empty, a null ``lang`` as the
empty string. Of equal texts only those with the smallest ``doc_id`` pass; a
document without id passes and makes no other fail. Labels that repeat a
document count if any of them says so. Rows repeated in ``documents`` each
count. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airfield_analytics.llm.components import broadcast_if_small, checkpointed, stored

SHORT, REPETITIVE, CAPITALS, SYMBOLS, COPY = FILTERS = ("short", "repetitive", "capitals", "symbols", "copy")

_COUNTS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")


def failed_filters(documents: DataFrame) -> DataFrame:
    """Which of ``FILTERS`` each document fails: ``doc_id, lang`` and a boolean for each.

    ``short``: under 100 words. ``repetitive``: under 80% of the words are
    distinct. ``capitals``: more than 10% of the characters are A-Z.
    ``symbols``: holds one of ``#$%&*|``. ``copy``: the same text has a smaller
    ``doc_id`` elsewhere.
    """
    text = F.coalesce("text", F.lit(""))
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    docs = stored(
        documents.select("doc_id", "lang", text.alias("text"), words.alias("words")).select(
            "doc_id", "lang",
            (F.size("words") < 100).alias(SHORT),
            (100 * F.size(F.array_distinct("words")).cast("long") < 80 * F.size("words").cast("long")).alias(REPETITIVE),
            (100 * F.length(F.regexp_replace("text", "[^A-Z]+", "")).cast("long") > 10 * F.length("text").cast("long")).alias(CAPITALS),
            F.col("text").rlike(r"[#$%&*|]").alias(SYMBOLS),
            F.xxhash64("text").alias("same"), F.crc32(F.col("text").cast("binary")).alias("check"),
        )
    )
    copied = checkpointed(
        docs.groupBy("same", "check").agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id"))
        .where("first_id < last_id").select("same", "check", "first_id")
    )
    return docs.join(broadcast_if_small(copied), ["same", "check"], "left").select(
        "doc_id", "lang", *FILTERS[:-1], F.coalesce(F.col("doc_id") > F.col("first_id"), F.lit(False)).alias(COPY)
    )


def removal_steps(n: int, orders: Sequence[Sequence[int]]) -> np.ndarray:
    """For each set of n filters (a bit mask) and each order the step that removes it, or n."""
    masks = np.where(np.arange(1 << n)[:, None] >> np.arange(n) & 1, 0, n)
    places = np.argsort(np.array(orders), axis=1).T
    return np.minimum(n, (masks[:, :, None] + places[None]).min(axis=1))


def _audit(names: Sequence[str]):
    """Task function: the counts of every order and step, from the sizes of the sets of failed filters."""
    n = len(names)
    orders = list(permutations(range(n)))
    steps = removal_steps(n, orders)
    fails = (np.arange(1 << n)[:, None] >> np.arange(n) & 1).astype(bool)
    filter_at = np.array(orders)
    labels = pa.array(["".join(names[f] for f in order) for order in orders]).take(pa.array(np.repeat(np.arange(len(orders)), n)))

    def removed_at(sizes: np.ndarray) -> np.ndarray:
        found = np.zeros((len(orders), n + 1), np.int64)
        np.add.at(found, (np.arange(len(orders))[None, :], steps), sizes[:, None])
        return found[:, :n]

    def audit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, sets in zip(batch.column("part"), batch.column("sets")):
                sizes = np.zeros((3, 1 << n), np.int64)
                for s in sets.as_py():
                    sizes[:, s["failed"]] = s["n"], s["good"], s["toxic"]
                removed, good, toxic = map(removed_at, sizes)
                failing = np.array([sizes[0, fails[:, f]].sum() for f in range(n)])
                shapley = np.bincount(filter_at.ravel(), removed.ravel(), n).astype(np.int64)
                counts = {
                    "kept": sizes[0].sum() - removed.cumsum(axis=1), "removed": removed,
                    "redundant": failing[filter_at] - removed, "unique_fails": sizes[0, 1 << filter_at],
                    "good_lost": good, "toxic_lost": toxic, "shapley": shapley[filter_at],
                }
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([part.as_py()] * len(labels), pa.string()), labels,
                        pa.array(np.tile(np.arange(1, n + 1, dtype=np.int32), len(orders))),
                        *(pa.array(counts[c].ravel()) for c in _COUNTS),
                    ],
                    ["part", "filter_order", "step", *_COUNTS],
                )

    return audit


def audit_filters(failed: DataFrame, labels: DataFrame, filters: dict[str, str]) -> DataFrame:
    """Counts for every part of a corpus, order of the filters and step.

    ``failed`` has ``doc_id``, ``lang`` and boolean columns that say which
    filters a document fails; ``filters`` maps these columns to the letters
    that stand for them in ``filter_order``. ``labels`` has ``doc_id``,
    ``quality`` and ``toxic`` (1 or 0). The number of orders grows fast; five
    filters have 120.

    Returns ``part`` (a value of ``lang``), ``filter_order``, ``step`` (from 1)
    and, for the filter at that step: ``kept`` (documents left after it),
    ``removed``, ``redundant`` (those that fail it but were removed before),
    ``unique_fails`` (those that fail no other filter), ``good_lost`` and
    ``toxic_lost`` (removed ones with that label) and ``shapley`` (what the
    filter removes, summed over all orders).
    """
    bits = sum((F.coalesce(F.col(c), F.lit(False)).cast("int") * (1 << i) for i, c in enumerate(filters)), F.lit(0))
    marked = checkpointed(
        labels.where("quality = 1 or toxic = 1").groupBy("doc_id")
        .agg(F.max(F.coalesce((F.col("quality") == 1), F.lit(False)).cast("int")).alias("good"),
             F.max(F.coalesce((F.col("toxic") == 1), F.lit(False)).cast("int")).alias("toxic"))
    )
    sets = (
        failed.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), bits.alias("failed"))
        .join(broadcast_if_small(marked), "doc_id", "left")
        .groupBy("part", "failed")
        .agg(F.count("*").alias("n"), F.coalesce(F.sum("good"), F.lit(0)).alias("good"), F.coalesce(F.sum("toxic"), F.lit(0)).alias("toxic"))
        .groupBy("part").agg(F.collect_list(F.struct("failed", "n", "good", "toxic")).alias("sets"))
    )
    schema = "part string, filter_order string, step int, " + ", ".join(f"{c} long" for c in _COUNTS)
    return sets.mapInArrow(_audit(list(filters.values())), schema)
