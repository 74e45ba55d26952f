"""Near-duplicate documents by MinHash, odd sketches and exact word shingles.

Every document becomes a set of word shingles. Its MinHash samples serve
twice: runs of them (bands) put likely copies in the same bucket, and all of
them, folded into a bitmap of parities (an odd sketch), tell from the
differing bits of two bitmaps how similar the sets are. Pairs whose sketches
come near the threshold are compared by their full sets, so every link is
exact.

Documents with equal sets are one node from the start. The nodes of a bucket
are compared in two rounds. The first deals large buckets into blocks, anew in
each table, and confirms a few likely links of each node, which mostly hold a
group together. The second looks for every link between groups that the first
left apart: nodes whose sketches allow one meet again with the least hashes of
their sets, which are whole sets for most texts and leave few pairs to confirm.
That finds the groups that all pairs would give, without listing all pairs.

Definitions for odd rows: a document without words (or without text) has an
empty set and is linked with nothing. Rows that share a ``doc_id`` are one
node. A row without ``doc_id`` is never linked: its component is null and it
is kept. An empty table gives an empty result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airfield_analytics.llm import text_arrays as ta
from airfield_analytics.llm.bucket_pairs import (
    MEETINGS,
    compare_in_blocks,
    compare_meetings,
    list_matrix,
    meetings_between_groups,
    shared_buckets,
)
from airfield_analytics.llm.components import broadcast_if_small, checkpointed, connected_components

#: MinHash samples of a document, and the 64-bit words of its odd sketch.
SAMPLES = 512
SKETCH_WORDS = 16
#: Pairs whose sketches say that they are less similar than the threshold by
#: more than this are not compared further; it is four standard deviations.
SKETCH_MARGIN = 0.1
#: Likely links of a node that the first round confirms, each from other tables.
FIRST_LINKS = 4
#: Hashes of a set that meet in the second round. Only larger sets are judged
#: by a part, and then within a margin of almost five standard deviations.
LEAST_HASHES = 4096
LEAST_MARGIN = 0.03

_SIGNATURES = "doc_id long, n_shingles long, set_hash long, bands array<int>, sketch array<long>"


def _shingle_sets(block: ta.Block, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of all texts, and where each text's begin.

    A text of fewer than ``k`` words has its whole word sequence as its one
    shingle.
    """
    found = ta.words(block, ta.NOT_SPACE)
    hashes, at = ta.shingles(found, k)
    row = ta.rows_of(at, found.first)
    short = np.flatnonzero((found.counts > 0) & (found.counts < k))
    if len(short):
        whole = np.zeros(len(short), np.uint64)
        for j in range(k - 1):
            has = found.counts[short] > j
            word = found.hashes[np.minimum(found.first[short] + j, len(found.hashes) - 1)]
            whole = np.where(has, ta.mix(whole + word + np.uint64(j + 1)), whole)
        hashes, row = np.concatenate([hashes, whole]), np.concatenate([row, short])
    order = np.lexsort((hashes, row))
    hashes, row = hashes[order], row[order]
    new = np.ones(len(row), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (row[1:] != row[:-1])
    hashes, row = hashes[new], row[new]
    return hashes, np.searchsorted(row, np.arange(len(block) + 1))


def _signer(k: int, bands: int, rows: int):
    """Task function: set size, set hash, band hashes and odd sketch of each text."""
    seeds = np.random.default_rng(7).integers(1, 1 << 62, SAMPLES, dtype=np.uint64) | np.uint64(1)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in ta.blocks(batches):
            hashes, first = _shingle_sets(block, k)
            sizes = np.diff(first)
            full = np.flatnonzero(sizes)
            starts = first[full]
            least = np.zeros((SAMPLES, len(full)), np.uint64)
            set_hash = np.zeros(len(block), np.uint64)
            if len(full):
                set_hash[full] = np.add.reduceat(ta.mix(hashes + np.uint64(99)), starts)
                values = np.empty_like(hashes)
                for s, seed in enumerate(seeds):
                    np.multiply(hashes, seed, out=values)
                    least[s] = np.minimum.reduceat(values, starts)
            # A sample is the element with the smallest product; seeds are odd,
            # so products and elements correspond one to one.
            tags = np.arange(1, SAMPLES + 1, dtype=np.uint64)[:, None]
            tagged = ta.mix(least ^ (tags << np.uint64(40)))
            keys = tagged[: bands * rows].reshape(bands, rows, len(full)).sum(axis=1, dtype=np.uint64)
            keys = (keys >> np.uint64(32)).astype(np.uint32)
            bits = np.zeros((len(full), SKETCH_WORDS * 64), np.uint8)
            for sample in tagged:
                bits[np.arange(len(full)), sample & np.uint64(SKETCH_WORDS * 64 - 1)] ^= 1
            sketch = np.packbits(bits, axis=1).view(np.int64)
            ends = np.zeros(len(block) + 1, np.int32)
            np.cumsum(sizes > 0, out=ends[1:])

            def lists(flat: np.ndarray, width: int) -> pa.Array:
                return pa.ListArray.from_arrays(pa.array(ends * width, pa.int32()), pa.array(flat.ravel()))

            yield pa.RecordBatch.from_arrays(
                [
                    block.rows.column("doc_id"),
                    pa.array(sizes.astype(np.int64)),
                    pa.array(set_hash.view(np.int64)),
                    lists(np.ascontiguousarray(keys.T).view(np.int32), bands),
                    lists(sketch, SKETCH_WORDS),
                ],
                ["doc_id", "n_shingles", "set_hash", "bands", "sketch"],
            )

    return sign


def _set_writer(k: int, most: int | None = None):
    """Task function: each text's shingle set, or its ``most`` least hashes, packed in order."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in ta.blocks(batches):
            hashes, first = _shingle_sets(block, k)
            sets = [hashes[a:b][:most].tobytes() for a, b in zip(first[:-1], first[1:])]
            yield pa.RecordBatch.from_arrays(
                [block.rows.column("doc_id"), pa.array(sets, pa.binary())], ["doc_id", "elements"]
            )

    return write


def _common(x: np.ndarray, y: np.ndarray) -> int:
    """How many hashes two sorted sets share."""
    small, large = (x, y) if len(x) <= len(y) else (y, x)
    if not len(small):
        return 0
    at = np.minimum(np.searchsorted(large, small), len(large) - 1)
    return int((large[at] == small).sum())


def _comparer(similarity: float):
    """Task function: the pairs whose sets are at least ``similarity`` alike."""
    percent = round(similarity * 100)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column("elements_a"), batch.column("elements_b")):
                x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                both = _common(x, y)
                keep.append(100 * both >= percent * (len(x) + len(y) - both))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return compare


def _differing_bits(similarity: float) -> float:
    """In how many bits the sketches of sets with this similarity differ.

    With n bits and k samples, sets of similarity J differ in about
    n / 2 * (1 - exp(-4 * k * (1 - J) / n)) bits.
    """
    bits = SKETCH_WORDS * 64
    return bits / 2 * (1 - math.exp(-4 * SAMPLES * (1 - max(similarity, 0.0)) / bits))


def _near(rows: pa.Table, a: np.ndarray, b: np.ndarray, similarity: float) -> tuple[np.ndarray, ...]:
    """The pairs whose sketches look at least ``similarity`` alike, and their differing bits."""
    sketch = list_matrix(rows, "sketch").view(np.uint64)
    differing = np.zeros(len(a), np.int64)
    for i in range(0, len(a), 1 << 15):
        part = slice(i, i + (1 << 15))
        differing[part] = np.bitwise_count(sketch[a[part]] ^ sketch[b[part]]).sum(axis=1, dtype=np.int64)
    near = differing <= _differing_bits(similarity)
    return a[near], b[near], differing[near]


def _nearest(similarity: float):
    """Comparison of a block's nodes: the smaller node that looks most like each, if likely a copy."""

    def compare(rows: pa.Table, a: np.ndarray, b: np.ndarray) -> pa.RecordBatch:
        a, b, differing = _near(rows, a, b, similarity)
        node = rows.column("node").to_numpy()
        a, b = np.where(node[a] < node[b], a, b), np.where(node[a] < node[b], b, a)
        order = np.lexsort((node[a], differing, b))
        chosen = order[np.unique(b[order], return_index=True)[1]]
        a, b, differing = a[chosen], b[chosen], differing[chosen]
        return pa.RecordBatch.from_arrays(
            [pa.array(node[a]), pa.array(node[b]), pa.array(rows.column("table").to_numpy()[b]), pa.array(differing)],
            ["a", "b", "table", "differing"],
        )

    return compare


def _between_groups(rows: pa.Table, a: np.ndarray, b: np.ndarray, similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """The pairs of different groups whose sketches allow a link."""
    group = rows.column("group").to_numpy()
    apart = group[a] != group[b]
    return _near(rows, a[apart], b[apart], similarity - SKETCH_MARGIN)[:2]


def _candidates(similarity: float):
    """Comparison of a meeting's nodes: those that may have a link to another group."""

    def compare(rows: pa.Table, a: np.ndarray, b: np.ndarray) -> pa.RecordBatch:
        chosen = np.unique(np.concatenate(_between_groups(rows, a, b, similarity)))
        found = rows.select([column.split()[0] for column in MEETINGS.split(", ")]).take(pa.array(chosen))
        return found.combine_chunks().to_batches()[0] if len(found) else pa.RecordBatch.from_pylist([], found.schema)

    return compare


def _possible(similarity: float):
    """Comparison of a meeting's nodes: the pairs whose least hashes allow a link."""

    def compare(rows: pa.Table, a: np.ndarray, b: np.ndarray) -> pa.RecordBatch:
        a, b = _between_groups(rows, a, b, similarity)
        sets = [np.frombuffer(x.as_buffer(), np.uint64) for x in rows.column("elements")]
        keep = np.zeros(len(a), bool)
        for i, (x, y) in enumerate(zip(a, b)):
            x, y = sets[x], sets[y]
            # Above the last hash of a cut set nothing is known.
            cut = [s[-1] for s in (x, y) if len(s) == LEAST_HASHES]
            if cut:
                x, y = (s[: np.searchsorted(s, min(cut), "right")] for s in (x, y))
            both = _common(x, y)
            keep[i] = both >= (similarity - LEAST_MARGIN * bool(cut)) * (len(x) + len(y) - both) - 1e-6
        a, b = rows.column("node").to_numpy()[a[keep]], rows.column("node").to_numpy()[b[keep]]
        return pa.RecordBatch.from_arrays([pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b))], ["a", "b"])

    return compare


def _sets(docs: DataFrame, ids: DataFrame, k: int, most: int | None = None) -> DataFrame:
    """``doc_id, elements``: the shingle sets of the documents with these ids."""
    chosen = docs.join(broadcast_if_small(checkpointed(ids.distinct())), "doc_id", "left_semi")
    return checkpointed(chosen.mapInArrow(_set_writer(k, most), "doc_id long, elements binary"))


def _linked(docs: DataFrame, pairs: DataFrame, k: int, similarity: float) -> DataFrame:
    """The pairs ``a, b`` whose documents are alike by their full sets."""
    sets = _sets(docs, pairs.select(F.explode(F.array("a", "b")).alias("doc_id")), k)
    a = sets.select(F.col("doc_id").alias("a"), F.col("elements").alias("elements_a"))
    b = sets.select(F.col("doc_id").alias("b"), F.col("elements").alias("elements_b"))
    return checkpointed(
        pairs.join(a, "a").join(b, "b").select("a", "b", "elements_a", "elements_b")
        .mapInArrow(_comparer(similarity), "a long, b long")
    )


def near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = 5,
    similarity: float = 0.8,
    bands: int = 24,
    rows: int = 4,
) -> DataFrame:
    """Each document's group of near-duplicates.

    Documents are linked when the sets of their ``shingle_words``-word
    shingles (words end at white space, A-Z lower-cased) have a Jaccard
    similarity of at least ``similarity``. With the default bands a pair
    right at 0.8 is missed with a probability of about 13 in a million.

    Returns ``doc_id``, ``n_shingles`` (size of the set), ``component_id``
    (the smallest doc_id reachable by links, itself included) and ``kept``
    (whether that is the document itself).
    """
    docs = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    signatures = checkpointed(docs.mapInArrow(_signer(shingle_words, bands, rows), _SIGNATURES))
    named = signatures.where("doc_id is not null and n_shingles > 0")
    # One node for all documents with the same set: the smallest doc_id.
    nodes = checkpointed(
        named.groupBy("set_hash", "n_shingles").agg(
            F.min("doc_id").alias("node"), F.first("bands").alias("bands"), F.first("sketch").alias("sketch")
        )
    )
    members = nodes.select("node", F.posexplode("bands").alias("table", "key")).select(
        "node", "table", F.xxhash64("table", "key").alias("bucket")
    )
    members = checkpointed(members.join(shared_buckets(members), "bucket"))
    likely = compare_in_blocks(
        members, nodes.select("node", "sketch"), _nearest(similarity), "a long, b long, table int, differing long"
    )
    likely = likely.groupBy("b", F.col("table") % FIRST_LINKS).agg(F.min(F.struct("differing", "a")).alias("nearest"))
    likely = likely.select("nearest.a", "b").distinct()
    links = _linked(docs, checkpointed(likely), shingle_words, similarity)

    groups = connected_components(links)
    grouped = checkpointed(
        nodes.join(groups, "node", "left")
        .select("node", "sketch", F.col("bands").alias("keys"), F.coalesce("component", "node").alias("group"))
    )
    meetings = meetings_between_groups(members, grouped.select("node", "group"))
    meetings = checkpointed(compare_meetings(meetings, grouped, _candidates(similarity), MEETINGS))
    least = _sets(docs, meetings.select(F.col("node").alias("doc_id")), shingle_words, LEAST_HASHES)
    facts = grouped.join(least.withColumnRenamed("doc_id", "node"), "node")
    possible = compare_meetings(meetings, facts, _possible(similarity), "a long, b long")
    links = links.union(_linked(docs, checkpointed(possible.distinct()), shingle_words, similarity))

    # Documents join their node, and rows with one doc_id are one node.
    same_set = named.join(
        nodes.select("set_hash", "n_shingles", "node"), ["set_hash", "n_shingles"]
    ).select(F.col("doc_id").alias("a"), F.col("node").alias("b"))
    groups = connected_components(links.union(same_set))
    component = F.coalesce("component", "doc_id")
    return signatures.select("doc_id", "n_shingles").join(
        groups.withColumnRenamed("node", "doc_id"), "doc_id", "left"
    ).select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept"),
    )
