"""Comparison of the members of hash buckets, however large a bucket is.

A bucket's members are dealt into blocks, and every two blocks of a bucket
meet in one task's memory. No task holds more than two blocks of a bucket at
once and no pairs are shuffled: what a comparison returns is up to its caller.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airfield_analytics.llm.components import checkpointed

BLOCK = 256
#: Columns of a node's part in a meeting of two blocks.
MEETINGS = "node long, table int, bucket long, block int, low int, high int"
#: Columns that tell two blocks of a bucket from all others.
_MEETING = ("bucket", "low", "high")
#: Pairs that are looked at in one go.
_AT_ONCE = 1 << 15


def shared_buckets(members: DataFrame) -> DataFrame:
    """The buckets with two or more members, and in how many blocks each is dealt."""
    counts = members.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    return checkpointed(counts.select("bucket", F.ceil(F.col("n") / BLOCK).cast("int").alias("blocks")))


def compare_in_buckets(
    members: DataFrame,
    buckets: DataFrame,
    facts: DataFrame,
    compare: Callable[[pa.Table, np.ndarray, np.ndarray], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Run ``compare`` on the pairs of members that meet in a bucket.

    ``members`` has ``node``, ``table`` (an int) and ``bucket``; ``facts``
    has what a comparison needs of each node, and ``keys``, its bucket keys
    in all tables. ``compare`` gets a table of rows and two arrays that say
    which of them to compare; a pair that shares buckets in several tables is
    among them once, in the first.
    """
    placed = (
        members.join(buckets, "bucket")
        .withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
        .withColumn("with", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    )
    return compare_meetings(_meetings(placed), facts, compare, schema)


def compare_in_blocks(
    members: DataFrame,
    facts: DataFrame,
    compare: Callable[[pa.Table, np.ndarray, np.ndarray], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Run ``compare`` on the pairs of members that share a block of a bucket.

    ``members`` has ``node``, ``table``, ``bucket`` and its number of
    ``blocks``. Each table deals its buckets anew, so members of a large
    bucket meet others in every table, and the work grows with their number,
    not with its square. ``facts`` is as above, but without ``keys``.
    """
    placed = members.withColumn("block", F.pmod(F.xxhash64("node", "table"), F.col("blocks")).cast("int"))
    return compare_meetings(_meetings(placed.withColumn("with", F.col("block"))), facts, compare, schema)


def meetings_between_groups(members: DataFrame, groups: DataFrame) -> DataFrame:
    """Meetings in which all members of a bucket meet those of other groups.

    ``members`` has ``node``, ``table`` and ``bucket``; ``groups`` has each
    node's ``group``. Members of a bucket's largest group have blocks of
    their own, which do not meet each other, and a bucket of one group is left
    out. So a large group costs little once it is known. The result is for
    ``compare_meetings``.
    """
    grouped = checkpointed(members.select("node", "table", "bucket").join(groups, "node"))
    sizes = grouped.groupBy("bucket", "group").agg(F.count("*").alias("n"))
    mixed = checkpointed(
        sizes.groupBy("bucket")
        .agg(F.max(F.struct("n", "group")).alias("most"), F.sum("n").alias("n"), F.count("*").alias("groups"))
        .where("groups > 1")
        .select(
            "bucket", F.col("most.group").alias("largest"),
            F.ceil(F.col("most.n") / BLOCK).cast("int").alias("own"),
            F.ceil((F.col("n") - F.col("most.n")) / BLOCK).cast("int").alias("others"),
        )
    )
    in_largest, spread = F.col("group") == F.col("largest"), F.xxhash64("node")
    placed = (
        grouped.join(mixed, "bucket")
        .withColumn(
            "block",
            F.when(in_largest, F.pmod(spread, F.col("own")))
            .otherwise(F.col("own") + F.pmod(spread, F.col("others"))).cast("int"),
        )
        .withColumn(
            "with",
            F.explode(F.sequence(F.when(in_largest, F.col("own")).otherwise(0), F.col("own") + F.col("others") - 1)),
        )
    )
    return _meetings(placed)


def _meetings(placed: DataFrame) -> DataFrame:
    """Members of ``block`` that are to meet those of the block ``with``."""
    return placed.select(
        "node", "table", "bucket", "block",
        F.least("block", "with").alias("low"), F.greatest("block", "with").alias("high"),
    )


def compare_meetings(
    meetings: DataFrame,
    facts: DataFrame,
    compare: Callable[[pa.Table, np.ndarray, np.ndarray], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Run ``compare`` on the pairs of each meeting; see ``compare_in_buckets``."""
    return (
        meetings.join(facts, "node")
        .repartition(*_MEETING).sortWithinPartitions(*_MEETING)
        .mapInArrow(_met(compare), schema)
    )


def _met(compare: Callable[[pa.Table, np.ndarray, np.ndarray], pa.RecordBatch]):
    """Task function: ``compare`` on sorted rows; those of a cut-off meeting wait."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting = None
        for batch in batches:
            for i in range(0, len(batch), 2048):
                rows = pa.Table.from_batches([batch.slice(i, 2048)])
                rows = pa.concat_tables([waiting, rows]) if waiting is not None else rows
                meeting = _columns(rows, _MEETING)
                end = int(np.argmax((meeting == meeting[-1]).all(axis=1)))
                waiting = rows.slice(end)
                if end:
                    yield compare(rows.slice(0, end), *_pairs(rows.slice(0, end)))
        if waiting is not None and len(waiting):
            yield compare(waiting, *_pairs(waiting))

    return run


def _columns(rows: pa.Table, names: tuple[str, ...]) -> np.ndarray:
    return np.column_stack([rows.column(c).to_numpy() for c in names])


def _pairs(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the rows to compare."""
    meeting = _columns(rows, _MEETING)
    new = np.ones(len(rows), bool)
    new[1:] = (meeting[1:] != meeting[:-1]).any(axis=1)
    ends = np.append(np.flatnonzero(new)[1:], len(rows))[np.cumsum(new) - 1]
    partners = ends - 1 - np.arange(len(rows))
    block, table = rows.column("block").to_numpy(), rows.column("table").to_numpy()
    keys = list_matrix(rows, "keys") if "keys" in rows.column_names else None
    single = meeting[:, 1] == meeting[:, 2]
    left, right = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for begin, end in slices(partners):
        a = np.repeat(np.arange(begin, end), partners[begin:end])
        b = a + 1 + np.arange(len(a)) - np.repeat(np.cumsum(partners[begin:end]) - partners[begin:end], partners[begin:end])
        # Where two blocks meet, pairs within one of them are compared elsewhere.
        due = single[a] | (block[a] != block[b])
        a, b = a[due], b[due]
        if keys is not None:
            earlier = np.arange(keys.shape[1]) < table[a][:, None]
            fresh = ~((keys[a] == keys[b]) & earlier).any(axis=1)
            a, b = a[fresh], b[fresh]
        left.append(a)
        right.append(b)
    return np.concatenate(left), np.concatenate(right)


def slices(sizes: np.ndarray) -> Iterator[tuple[int, int]]:
    """Cut rows into slices whose sizes add up to no more than fits in memory."""
    total, begin = np.cumsum(sizes), 0
    while begin < len(sizes):
        before = total[begin - 1] if begin else 0
        end = max(begin + 1, int(np.searchsorted(total, before + _AT_ONCE, "right")))
        yield begin, end
        begin = end


def list_matrix(rows: pa.Table, column: str) -> np.ndarray:
    """A column of equally long lists as a matrix."""
    return rows.column(column).combine_chunks().flatten().to_numpy().reshape(len(rows), -1)


def least_reached(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of n rows the first row that it reaches by the links a-b."""
    label = np.arange(n)
    while True:
        least = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, a, least)
        np.minimum.at(new, b, least)
        new = new[new]
        if (new == label).all():
            return label
        label = new
