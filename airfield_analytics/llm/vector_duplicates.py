"""Near-duplicate vectors by Euclidean hashing and exact cosines.

Vectors are scaled to length 1, where a high cosine is a short distance. In
each of many tables a vector's bucket is a set of random projections, cut
into steps: close vectors mostly fall into the same steps. Within a bucket
the exact cosine decides, in double precision.

Equal vectors count as one until the end. Large buckets are cut into blocks
and compared block by block, so no task holds a whole bucket; a pair that
meets in several tables counts in the first. What leaves a block is a row for
each vector, never one for each pair.

Definitions for odd rows: a vector that is null, zero or has null or
non-finite components, and one without label or id, is linked with nothing
and kept. Vectors of different lengths are never linked. Every row counts as
a vector, repeated ones too. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airfield_analytics.llm.bucket_pairs import compare_in_buckets, least_reached, shared_buckets
from airfield_analytics.llm.components import checkpointed, connected_components

def _hasher(tables: int, projections: int, step: float):
    """Task function: the bucket of each vector in each table."""

    def hash_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        drawn: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for whole in batches:
            for i in range(0, len(whole), 1024):
                batch = whole.slice(i, 1024)
                vectors = [np.asarray(v, float) for v in batch.column("vector").to_pylist()]
                keys = np.zeros((len(batch), tables), np.int32)
                sizes = np.array([len(v) for v in vectors])
                for size in np.unique(sizes):
                    if size not in drawn:
                        rng = np.random.default_rng(int(size))
                        drawn[size] = (
                            rng.standard_normal((size, tables * projections)),
                            rng.uniform(0, step, tables * projections),
                        )
                    axes, shifts = drawn[size]
                    rows = np.flatnonzero(sizes == size)
                    x = np.stack([vectors[r] for r in rows])
                    x /= np.abs(x).max(axis=1, keepdims=True)
                    x /= np.linalg.norm(x, axis=1, keepdims=True)
                    steps = np.floor((x @ axes + shifts) / step).astype(np.int64)
                    weights = np.random.default_rng(5).integers(1, 1 << 40, projections) | 1
                    mixed = (steps.reshape(len(rows), tables, projections) * weights).sum(axis=2)
                    keys[rows] = (mixed ^ (mixed >> 29)).astype(np.int32)
                lists = pa.ListArray.from_arrays(
                    pa.array(np.arange(len(batch) + 1) * tables, pa.int32()), pa.array(keys.ravel())
                )
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(c) for c in ("node", "label", "copies", "vector")), lists],
                    ["node", "label", "copies", "vector", "keys"],
                )

    return hash_vectors


def _comparer(cosine: float):
    """Comparison of a bucket's vectors: how many links each has, and one that it reaches."""

    def compare(rows: pa.Table, a: np.ndarray, b: np.ndarray) -> pa.RecordBatch:
        node, copies = rows.column("node").to_numpy(), rows.column("copies").to_numpy()
        vectors = rows.column("vector").to_numpy()
        sizes = np.array([len(v) for v in vectors])
        close = np.zeros(len(a), bool)
        for size in np.unique(sizes):
            x = np.zeros((len(rows), size))
            x[sizes == size] = np.stack(vectors[sizes == size])
            x /= np.maximum(np.abs(x).max(axis=1, keepdims=True), 1e-300)
            x /= np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-300)
            for i in range(0, len(a), 1 << 15):
                part = slice(i, i + (1 << 15))
                close[part] |= np.einsum("ij,ij->i", x[a[part]], x[b[part]]) >= cosine
        a, b = a[close], b[close]
        links = np.zeros(len(rows), np.int64)
        np.add.at(links, a, copies[b])
        np.add.at(links, b, copies[a])
        linked = np.flatnonzero(links)
        reached = least_reached(len(rows), a, b)[linked]
        return pa.RecordBatch.from_arrays(
            [pa.array(node[linked]), pa.array(node[reached]), pa.array(links[linked])], ["node", "other", "links"]
        )

    return compare


def near_duplicate_vectors(
    vectors: DataFrame, cosine: float = 0.93, tables: int = 96, projections: int = 14, step: float = 1.5
) -> DataFrame:
    """Links between vectors with equal labels and a cosine of ``cosine`` or more.

    ``vectors`` has ``vec_id``, ``embedding`` (array) and ``label``. With the
    defaults a pair right at 0.93 is found with a probability of 0.98, at
    0.95 of 0.999.

    Returns ``vec_id``, ``n_links`` (other vectors linked directly),
    ``component_id`` (the smallest vec_id reachable by links, itself
    included) and ``kept`` (whether that is the vector itself).
    """
    sound = F.coalesce(
        F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
        & F.exists("vector", lambda x: x != 0)
        & F.col("vec_id").isNotNull() & F.col("label").isNotNull(),
        F.lit(False),
    )
    rows = vectors.select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("vector"), "label"
    )
    usable = rows.where(sound).withColumn("same", F.xxhash64("label", "vector"))
    nodes = checkpointed(
        usable.groupBy("same", "label", "vector").agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"))
    )
    hashed = checkpointed(
        nodes.select("node", F.xxhash64("label").alias("label"), "copies", F.col("vector").cast("array<double>").alias("vector"))
        .mapInArrow(
            _hasher(tables, projections, step),
            "node long, label long, copies long, vector array<double>, keys array<int>",
        )
    )
    members = hashed.select("node", "label", F.size("vector").alias("size"), F.posexplode("keys").alias("table", "key"))
    members = members.select("node", "table", F.xxhash64("label", "size", "table", "key").alias("bucket"))
    found = checkpointed(
        compare_in_buckets(
            members, shared_buckets(members), hashed.select("node", "copies", "vector", "keys"),
            _comparer(cosine), "node long, other long, links long",
        )
    )
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    components = connected_components(found.select(F.col("node").alias("a"), F.col("other").alias("b")))
    facts = checkpointed(
        nodes.select("same", "node", "copies").join(links, "node", "left").join(components, "node", "left")
        .select(
            "same", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
            F.coalesce("component", "node").alias("component_id"),
        )
    )
    ids = rows.select("vec_id", F.when(sound, F.xxhash64("label", "vector")).alias("same"))
    component = F.coalesce("component_id", "vec_id")
    return ids.join(facts, "same", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"), component.alias("component_id"),
        F.coalesce(component == F.col("vec_id"), F.lit(True)).alias("kept"),
    )
