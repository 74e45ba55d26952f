"""Packing of tokenized documents into sequences of one length, without padding.

All token ids stand in one long line, document after document, and the line
is cut every ``length`` ids. Two passes give every document its place in it:
the first writes each task's ids with the place within that task's share and
so yields the shares' totals; their running sum is where each share begins.
No document is moved, and only one number per task meets in one place.

Definitions for odd rows: a null text counts as empty and still gets its end
id; every row is packed, repeated ones too; ``doc_id`` may be null. An empty
table gives an empty result.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from airfield_analytics.llm import text_arrays as ta
from airfield_analytics.llm.components import broadcast_if_small, checkpointed
from airfield_analytics.session import new_run_dir

#: White space with which a text can't be cut into words: the tokenizer may
#: join such a character with a space that follows.
_OTHER_SPACE = r"[\t\x0b-\r\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
_LONG = 64  # bytes of a word that is not remembered
_SPACES = np.isin(np.arange(256), [10, 32])


class ByteLevelEncoder:
    """Ids of texts by a byte-level BPE tokenizer that cuts texts at spaces.

    A word with the spaces before it has the same ids everywhere, and most of a
    corpus is words seen before. So the words of a block are looked up by their
    hashes, all at once, and only new ones are tokenized. Every word's bytes
    are compared with those that its ids came from. Up to ``remembered`` bytes
    of words are kept; what the ids are doesn't depend on it.
    """

    def __init__(self, tokenizer_json: str, end_id: int, remembered: int = 8 << 20):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        size = self._tokenizer.get_vocab_size()
        self.dtype = np.dtype("<u2" if max(size, end_id + 1) <= 1 << 16 else "<u4")
        # Each character of a byte-level token stands for a byte.
        self._lengths = np.zeros(size, np.int64)
        for token, i in self._tokenizer.get_vocab().items():
            self._lengths[i] = len(token)
        self._end_id, self._remembered = end_id, remembered
        self._forget()

    def _forget(self) -> None:
        self._hashes = np.zeros(0, np.uint64)  # sorted, with the word of each
        self._words = np.zeros(0, np.int64)
        # Word 0 stands for the end of a text.
        self._bytes, self._byte_ends = np.zeros(0, np.uint8), np.zeros(1, np.int64)
        self._ids, self._id_ends = np.array([self._end_id], self.dtype), np.ones(1, np.int64)

    def _tokenized(self, texts: list[str]) -> list[np.ndarray]:
        found = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(x.ids, self.dtype) for x in found]

    def _learn(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, alone: np.ndarray) -> np.ndarray:
        """Tokenizes new words, many in one text unless they must stand alone; returns their numbers."""
        sizes = ends - starts
        last = np.cumsum(sizes)
        line = data[np.repeat(starts - last + sizes, sizes) + np.arange(last[-1])]
        cut = alone | (np.arange(len(alone)) % 200 == 0)
        cut[1:] |= alone[:-1]
        text, bounds = line.tobytes(), [*(last - sizes)[cut].tolist(), len(line)]
        ids = np.concatenate(self._tokenized([text[a:b].decode() for a, b in zip(bounds, bounds[1:])]))
        id_ends = np.searchsorted(np.cumsum(self._lengths[ids]), last) + 1
        first = len(self._byte_ends)
        self._byte_ends = np.concatenate([self._byte_ends, len(self._bytes) + last])
        self._id_ends = np.concatenate([self._id_ends, len(self._ids) + id_ends])
        self._bytes, self._ids = np.concatenate([self._bytes, line]), np.concatenate([self._ids, ids])
        return np.arange(first, len(self._byte_ends))

    def _look_up(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, whole: np.ndarray) -> np.ndarray:
        """The number of each word, after learning the new ones."""
        hashes, at, same = np.unique(ta.RollingHash(data).of(starts, ends), return_index=True, return_inverse=True)
        words = np.zeros(len(hashes), np.int64)
        place = np.searchsorted(self._hashes, hashes)
        known = np.zeros(len(hashes), bool)
        inside = place < len(self._hashes)
        known[inside] = self._hashes[place[inside]] == hashes[inside]
        words[known] = self._words[place[known]]
        # Short words first: they are kept, the others only for this block.
        new = np.flatnonzero(~known)
        long = (ends - starts)[at[new]] > _LONG
        new = np.concatenate([new[~long], new[long]])
        if len(new):
            first, last = starts[at[new]], ends[at[new]]
            alone = whole[at[new]] | ~_SPACES[data[first]] | _SPACES[data[last - 1]]
            words[new] = self._learn(data, first, last, alone)
            kept = new[: int((~long).sum())]
            self._hashes = np.insert(self._hashes, place[kept], hashes[kept])
            self._words = np.insert(self._words, place[kept], words[kept])
            self._kept = len(self._byte_ends) - int(long.sum())
        return words[same]

    def _drop_long(self, kept: int) -> None:
        self._byte_ends, self._id_ends = self._byte_ends[:kept], self._id_ends[:kept]
        self._bytes, self._ids = self._bytes[: self._byte_ends[-1]], self._ids[: self._id_ends[-1]]

    def _same_bytes(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, words: np.ndarray) -> bool:
        sizes, first = ends - starts, self._byte_ends[words - 1]
        if (self._byte_ends[words] - first != sizes).any():
            return False
        # The words fill the block without a gap.
        return bool((self._bytes[np.repeat(first - starts, sizes) + np.arange(len(data))] == data).all())

    def encode(self, block: ta.Block) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts of a block, each closed by the end id, and how many each has."""
        data, offsets = block.data, block.offsets
        if len(self._bytes) > self._remembered:
            self._forget()
        texts = block.rows.column("text")
        whole = pc.fill_null(pc.match_substring_regex(texts, _OTHER_SPACE), False).to_numpy(zero_copy_only=False)
        filled = np.diff(offsets) > 0
        begins = np.zeros(len(data), bool)
        space = _SPACES[data]
        begins[1:] = space[1:] & ~space[:-1]
        for i in np.flatnonzero(whole):
            begins[offsets[i] : offsets[i + 1]] = False
        begins[offsets[:-1][filled]] = True
        starts = np.flatnonzero(begins)
        ends = np.append(starts[1:], len(data))[: len(starts)]
        self._kept = len(self._byte_ends)
        words = self._look_up(data, starts, ends, whole[ta.rows_of(starts, offsets)])
        if not self._same_bytes(data, starts, ends, words):  # two words with one hash
            ids = self._tokenized([t or "" for t in texts.to_pylist()])
            self._forget()
            return np.concatenate([np.append(x, self.dtype.type(self._end_id)) for x in ids]), np.array([len(x) + 1 for x in ids])
        closes = np.searchsorted(starts, offsets[1:])
        words = np.insert(words, closes, 0)
        begin = np.where(words > 0, self._id_ends[words - 1], 0)
        sizes = self._id_ends[words] - begin
        total = np.concatenate([[0], np.cumsum(sizes)])
        ids = self._ids[np.repeat(begin - total[:-1], sizes) + np.arange(total[-1])]
        self._drop_long(self._kept)
        text_ends = total[closes + np.arange(1, len(closes) + 1)]
        return ids, np.diff(text_ends, prepend=0)


@lru_cache(maxsize=1)
def _encoder(tokenizer_json: str, end_id: int) -> ByteLevelEncoder:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
    return ByteLevelEncoder(tokenizer_json, end_id)


def _tokenize(shared, end_id: int):
    """Task function: each document's ids and its place in this task's share."""

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(shared.value, end_id)
        share, before = TaskContext.get().partitionId(), 0
        for block in ta.blocks(batches):
            ids, counts = encoder.encode(block)
            ends = np.concatenate([[0], np.cumsum(counts)])
            places = before + ends[:-1]
            before += int(ends[-1])
            ends = (ends * encoder.dtype.itemsize).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.full(len(block), share, np.int32)),
                    pa.array(places),
                    block.rows.column("doc_id").cast(pa.int64()),
                    pa.array(counts),
                    pa.Array.from_buffers(pa.binary(), len(block), [None, pa.py_buffer(ends), pa.py_buffer(ids)]),
                ],
                ["share", "place", "doc_id", "doc_tokens", "doc_ids"],
            )

    return tokenize


def _cut(length: int):
    """Task function: the pieces of each document that fall into one sequence."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places, counts = batch.column("place").to_numpy(), batch.column("doc_tokens").to_numpy()
            n = (places + counts - 1) // length - places // length + 1
            row = np.repeat(np.arange(len(n)), n)
            sequence = places[row] // length + np.arange(len(row)) - (np.cumsum(n) - n)[row]
            start = np.maximum(sequence * length - places[row], 0)
            end = np.minimum((sequence + 1) * length - places[row], counts[row])
            ids = batch.column("doc_ids")
            pieces, at = [], 0
            for i, pieces_of in enumerate(n):
                data = ids[i].as_buffer()
                data = np.frombuffer(data, f"<u{len(data) // counts[i]}").astype("<u4")
                pieces += [data[a:b].tobytes() for a, b in zip(start[at : at + pieces_of], end[at : at + pieces_of])]
                at += pieces_of
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").take(pa.array(row)),
                    pa.array(start),
                    pa.array(end - start),
                    pa.array(counts[row]),
                    pa.array(sequence),
                    pa.array(places[row] + start - sequence * length),
                    pa.array(pieces, pa.binary()),
                ],
                ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"],
            )

    return cut


def pack_documents(documents: DataFrame, tokenizer_file: str, length: int = 2048, end_id: int = 1) -> DataFrame:
    """Cut the tokenized documents into sequences of ``length`` ids.

    ``tokenizer_file`` describes a byte-level BPE tokenizer (the ``tokenizers``
    format); ``end_id`` closes each document. Only the very last sequence can
    be shorter than ``length``.

    Returns a row for each part of a document that lies in one sequence:
    ``doc_id``, ``start`` (ids of the document before it), ``length``,
    ``doc_tokens``, ``sequence_id``, ``offset`` (its place there) and ``ids``
    (unsigned 32-bit little-endian numbers).
    """
    spark = documents.sparkSession
    with open(tokenizer_file, encoding="utf-8") as f:
        shared = spark.sparkContext.broadcast(f.read())
    path = f"{new_run_dir(spark, 'packing')}/tokens"
    documents.select("doc_id", "text").mapInArrow(
        _tokenize(shared, end_id), "share int, place long, doc_id long, doc_tokens long, doc_ids binary"
    ).write.option("compression", "zstd").parquet(path)
    tokens = spark.read.parquet(path)
    totals = tokens.groupBy("share").agg(F.sum("doc_tokens").alias("total"))
    up_to_here = Window.orderBy("share").rowsBetween(Window.unboundedPreceding, -1)
    begins = checkpointed(
        totals.select("share", F.coalesce(F.sum("total").over(up_to_here), F.lit(0)).alias("begin"))
    )
    return (
        tokens.join(broadcast_if_small(begins), "share")
        .select("doc_id", (F.col("begin") + F.col("place")).alias("place"), "doc_tokens", "doc_ids")
        .mapInArrow(
            _cut(length),
            "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary",
        )
    )
