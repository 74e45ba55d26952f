"""Text quality by the votes of similar labelled texts.

Texts become vectors of latent semantics: counts of byte trigrams, of trigrams
of their shape (where all small letters are alike, and so are capitals and
digits) and of length classes. Trigrams are hashed to a fixed number of
features. They are weighted by how rare each is in the whole corpus and
projected to the main directions of the labelled texts. Every document is compared with every labelled vector by
cosine, block by block, and its nearest neighbours vote with their
similarity.

Definitions for odd rows: null and empty texts are alike and are scored by
their length class. Labels are averaged over rows that repeat a text; rows
with a null label or id teach nothing. With nothing to learn from, every
score is 0.5.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airfield_analytics.llm import text_arrays as ta
from airfield_analytics.llm.components import broadcast_if_small, checkpointed

TRIGRAMS = 512  # features for the trigrams of bytes, and as many for those of shapes
LENGTHS = 24
FEATURES = 2 * TRIGRAMS + LENGTHS
#: Parts of a vector and how much each weighs.
_PARTS = ((0, TRIGRAMS, 0.5), (TRIGRAMS, 2 * TRIGRAMS, 1.0), (2 * TRIGRAMS, FEATURES, 0.3))

_SHAPES = np.arange(256, dtype=np.uint8)
_SHAPES[97:123] = _SHAPES[128:] = ord("a")
_SHAPES[65:91] = ord("A")
_SHAPES[48:58] = ord("0")


def _trigrams(data: np.ndarray) -> np.ndarray:
    """The feature, from 0 to ``TRIGRAMS - 1``, of each three bytes."""
    b = data.astype(np.uint32)
    code = b[:-2] * np.uint32(0x9E3779B1) + b[1:-1] * np.uint32(0x85EBCA6B) + b[2:] * np.uint32(0xC2B2AE35)
    return ((code ^ (code >> np.uint32(15))) * np.uint32(0x2C1B3C6D) >> np.uint32(16)) % np.uint32(TRIGRAMS)


def _counts(block: ta.Block) -> np.ndarray:
    """Features of each text: counts of trigrams and one mark for its length class."""
    n, size = len(block), np.diff(block.offsets)
    out = np.zeros((n, FEATURES), np.float32)
    if len(block.data) > 2:
        row = np.repeat(np.arange(n) * TRIGRAMS, size)
        inside = row[:-2] == row[2:]
        for first, data in ((0, block.data), (TRIGRAMS, _SHAPES[block.data])):
            flat = (row[:-2] + _trigrams(data))[inside]
            out[:, first : first + TRIGRAMS] = np.bincount(flat, minlength=n * TRIGRAMS).reshape(n, TRIGRAMS)
    out[np.arange(n), 2 * TRIGRAMS + np.minimum(np.log2(size + 1).astype(int), LENGTHS - 1)] = 1
    return out


def _document_frequency(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Task function: in how many of the task's texts each feature occurs."""
    found = np.zeros(FEATURES, np.int64)
    for block in ta.blocks(batches):
        found += (_counts(block) > 0).sum(axis=0)
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(FEATURES)), pa.array(found)], ["feature", "texts"])


def _vectors(counts: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Weighted features, each part of the vector scaled to its own length."""
    out = np.log1p(counts) * weights
    for first, end, weight in _PARTS:
        part = out[:, first:end]
        part *= weight / np.maximum(np.linalg.norm(part, axis=1, keepdims=True), 1e-9)
    return out


def _unit(x: np.ndarray) -> np.ndarray:
    return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-9)


def _voter(
    weights: np.ndarray, axes: np.ndarray, known: np.ndarray, labels: np.ndarray, neighbours: int, row_id: str
):
    """Task function: the share of similar labelled texts that are good."""

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k = min(neighbours, len(labels))
        for block in ta.blocks(batches):
            scores = np.empty(len(block))
            vectors = _unit(_vectors(_counts(block), weights) @ axes)
            for i in range(0, len(vectors), 256):
                likeness = vectors[i : i + 256] @ known.T
                nearest = np.argpartition(-likeness, k - 1, axis=1)[:, :k]
                votes = np.maximum(np.take_along_axis(likeness, nearest, axis=1), 1e-6).astype(float)
                scores[i : i + 256] = (votes * labels[nearest]).sum(axis=1) / votes.sum(axis=1)
            yield pa.RecordBatch.from_arrays(
                [block.rows.column(row_id), pa.array(np.clip(scores, 0.0, 1.0))], [row_id, "score"]
            )

    return vote


def labelled_texts(documents: DataFrame, labels: DataFrame, most: int) -> DataFrame:
    """About ``most`` distinct texts with their label: ``text, label``.

    ``labels`` has ``doc_id`` and ``label`` (0 or 1). Where there are more,
    a hash of the id picks them.
    """
    known = labels.where("doc_id is not null and label is not null")
    share = min(1.0, most / max(1, known.count()))
    picked = checkpointed(
        known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < int(share * (1 << 30)))
        .groupBy("doc_id").agg(F.avg("label").alias("label"))
    )
    return (
        documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
        .join(broadcast_if_small(picked), "doc_id")
        .groupBy("text").agg(F.avg("label").alias("label"))
    )


def score_quality(
    documents: DataFrame,
    labels: DataFrame,
    most_labelled: int = 4000,
    dimensions: int = 64,
    neighbours: int = 7,
    row_id: str = "doc_id",
) -> DataFrame:
    """How likely each whole text is good: ``doc_id, score`` (0 to 1).

    ``labels`` says of some documents (``doc_id``) whether they are good
    (``label`` 1) or not (0); about ``most_labelled`` of them are used. How
    rare a feature is counts over all documents. Where ``doc_id`` doesn't tell
    rows apart, ``row_id`` names a column of numbers to return in its place.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    scored = documents.select(F.col(row_id).cast("long").alias(row_id), "text")
    sample = labelled_texts(texts, labels, most_labelled)
    features = sample.select("text", "label").mapInArrow(_features_of, "label double, counts binary").collect()
    if not features:
        return scored.select(row_id, F.lit(0.5).alias("score"))
    frequency = (
        texts.select("text").mapInArrow(_document_frequency, "feature long, texts long")
        .groupBy("feature").agg(F.sum("texts").alias("texts")).collect()
    )
    seen = np.zeros(FEATURES)
    for r in frequency:
        seen[r["feature"]] = r["texts"]
    total = seen[2 * TRIGRAMS :].sum()  # every text has one length class
    weights = (np.log((total + 1) / (seen + 1)) + 0.1).astype(np.float32)
    counts = np.stack([np.frombuffer(r["counts"], np.uint16) for r in features]).astype(np.float32)
    labels_of = np.array([r["label"] for r in features])
    vectors = _vectors(counts, weights)
    _, axes = np.linalg.eigh(vectors.T @ vectors)
    axes = np.ascontiguousarray(axes[:, ::-1][:, :dimensions], np.float32)
    known = _unit(vectors @ axes)
    return scored.mapInArrow(
        _voter(weights, axes, known, labels_of, neighbours, row_id), f"{row_id} long, score double"
    )


def _features_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Task function: the features of labelled texts, packed."""
    for block in ta.blocks(batches):
        counts = np.minimum(_counts(block), 65535).astype(np.uint16)
        yield pa.RecordBatch.from_arrays(
            [block.rows.column("label"), pa.array([x.tobytes() for x in counts], pa.binary())], ["label", "counts"]
        )
