"""Phrases whose words occur together far more often than apart.

Each task indexes its share of the corpus, shard by shard, as an FM-index over
word ids: all places of a shard sorted by the words that follow, and beside
each place the word before it (the Burrows-Wheeler transform). The places
where a phrase occurs are then one interval. It splits by the next word into
the intervals of phrases extended to the right, and the words before its
places count the phrases extended to the left. So every phrase of up to three
words is counted without a list of all phrases. Spark adds up the shards.

Few phrases are frequent, and a phrase is only if its parts are. So two passes
go over the texts. The first counts words and pairs as hashes. The second counts
those phrases of three words whose pairs are frequent, and hands over what the
frequent words and pairs consist of. Nearly every task holds the most frequent
ones, but one needs to tell. So texts are dealt into parts by their hash, the
first ones small, and a word or pair is told by texts of the first part that has
it. The most frequent ones are told by few texts, and rare ones by what has them.
Most texts are in the last part, so its number compresses well. What is frequent,
and in which part it is told, goes to all tasks as a bit filter of limited size.
It may let through rare phrases, which cost a little and are dropped by their
exact counts, but never holds back a frequent one. On a corpus too large for the
filter more phrases are counted, not fewer.

Definitions for odd rows: a null text counts as empty; a null ``lang`` counts as
``und``; every row counts, repeated ones too. An empty table gives an empty
result. Words are told apart by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airfield_analytics.llm import text_arrays as ta
from airfield_analytics.llm.components import broadcast_if_small, checkpointed, stored

_BREAKS = np.zeros(256, bool)  # bytes that no phrase reaches across
_BREAKS[[*b".,;:!?", *range(10, 14)]] = True
_IN_WORD = ~_BREAKS
_IN_WORD[[9, 32]] = False

SHARD_BYTES = 5 << 20  # of text in an index
_ROWS_AT_ONCE = 1 << 16  # that a task hands to Spark
_PAIR = np.uint64(0xD1342543DE82EF95)
_BITMAP = 1 << 15  # bits that Spark's bitmap functions keep together
_MOST_BITS = 1 << 29
_PART_SHARES = (512, 64, 8)  # one text in so many is in this part or an earlier one; the rest are in a last one
_PART_BITS = 0x0001000100010001  # put a part's number where the bit filter looks
_SPREAD = 64  # tasks that share the ranking of a language


def _pair_hash(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return ta.mix(first * _PAIR + second)


def _in_part(hashes: np.ndarray, parts: np.ndarray) -> np.ndarray:
    """Hashes of phrases together with a part of the texts."""
    return hashes ^ ((parts.astype(np.uint64) + np.uint64(1)) * np.uint64(_PART_BITS))


@dataclass
class _Words:
    """Words of some blocks of texts, in order."""

    keys: np.ndarray  # hash of word and language
    joined: np.ndarray  # whether the next word belongs to the same phrase
    rows: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def _words(block: ta.Block) -> _Words:
    found = ta.words(block, _IN_WORD)
    rows = np.repeat(np.arange(len(block)), found.counts)
    lang = block.rows.column("lang_key").to_numpy().view(np.uint64)
    breaks = np.zeros(len(block.data) + 1, np.int32)
    np.cumsum(_BREAKS[block.data], out=breaks[1:])
    joined = np.zeros(len(rows), bool)
    joined[:-1] = (rows[1:] == rows[:-1]) & (breaks[found.starts[1:]] == breaks[found.ends[:-1]])
    keys = ta.mix(found.hashes ^ lang[rows])
    return _Words(keys, joined, *(x.astype(np.int32) for x in (rows, found.starts, found.ends)))


class PhraseIndex:
    """The FM-index of a shard: phrases of one to three words and how often they occur.

    ``keys`` has the hash of each distinct word; phrases are given as their
    places there. ``parts`` and ``pair_parts`` have the first part of the texts
    that each word and each pair occurs in.
    """

    def __init__(self, blocks: list[ta.Block]):
        parts = [_words(b) for b in blocks]
        keys, joined, self._rows, self._starts, self._ends = (
            np.concatenate([getattr(p, name) for p in parts]) for name in ("keys", "joined", "rows", "starts", "ends")
        )
        # Rows and places of words are those of their block.
        self._block_words = np.cumsum([0, *(len(p.keys) for p in parts)])
        self._block_rows = np.cumsum([0, *map(len, blocks)])
        self._block_bytes = np.cumsum([0, *(len(b.data) for b in blocks)])
        self._data = np.concatenate([b.data for b in blocks])
        self._langs = pa.chunked_array([b.rows.column("lang") for b in blocks])
        self._lang_keys = np.concatenate([b.rows.column("lang_key").to_numpy().view(np.uint64) for b in blocks])
        del parts
        self.keys, self._first, ids = np.unique(keys, return_index=True, return_inverse=True)
        del keys
        ids += 1
        self.counts = np.bincount(ids)[1:]
        # The shard as one line of ids from 1, with a 0 before and after each piece.
        line = np.zeros(len(ids) + int((~joined).sum()) + 1, np.int64)
        line[1 + np.arange(len(ids)) + np.cumsum(~joined) - ~joined] = ids
        del ids
        places = np.flatnonzero(line)
        self._size = len(self.keys) + 1
        pairs = line[places] * self._size + line[np.minimum(places + 1, len(line) - 1)]
        order = np.argsort(pairs, kind="stable")
        self._before = line[places[order] - 1]
        pairs = pairs[order]
        parts = np.concatenate([b.rows.column("part").to_numpy() for b in blocks]).astype(np.uint8)
        parts = parts[self._rows_in_shard()][order]
        new = np.ones(len(pairs), bool)
        new[1:] = pairs[1:] != pairs[:-1]
        self._begin = np.flatnonzero(new)
        self._end = np.append(self._begin[1:], len(pairs))[: len(self._begin)]
        first, second = np.divmod(pairs[self._begin], self._size)
        self.pair_parts = np.minimum.reduceat(parts, self._begin)
        self.parts = np.minimum.reduceat(self.pair_parts, np.flatnonzero(np.diff(first, prepend=0)))
        whole = second > 0
        self._begin, self._end = self._begin[whole], self._end[whole]
        self._pair = first[whole] - 1, second[whole] - 1
        self.pair_parts = self.pair_parts[whole]

    def _rows_in_shard(self) -> np.ndarray:
        """The row of each word, counted from the shard's first."""
        return self._rows + np.repeat(self._block_rows[:-1], np.diff(self._block_words))

    def pairs(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each pair of neighbouring words and its count."""
        return *self._pair, self._end - self._begin

    def triples(self, pairs: np.ndarray) -> tuple[np.ndarray, ...]:
        """The phrases that put a word before the given pairs (positions in ``pairs()``), and their counts."""
        sizes = (self._end - self._begin)[pairs]
        pair = np.repeat(pairs, sizes)
        at = np.arange(len(pair)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + self._begin[pair]
        extended = pair * self._size + self._before[at]
        found, counts = np.unique(extended[self._before[at] > 0], return_counts=True)
        pair, before = np.divmod(found, self._size)
        return before - 1, self._pair[0][pair], self._pair[1][pair], counts

    def totals(self) -> tuple[np.ndarray, np.ndarray]:
        """The key of each language and its number of words."""
        langs, lang = np.unique(self._lang_keys, return_inverse=True)
        return langs, np.bincount(lang[self._rows_in_shard()], minlength=len(langs))

    def texts(self, words: np.ndarray) -> tuple[pa.Array, pa.Array]:
        """The given words, A-Z lower-cased, and their languages."""
        at = self._first[words]
        block = ta.rows_of(at, self._block_words)
        starts = self._starts[at] + self._block_bytes[block]
        sizes = (self._ends[at] - self._starts[at]).astype(np.int64)
        offsets = np.concatenate([[0], np.cumsum(sizes)])
        data = self._data[np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])]
        data = np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint8)
        texts = pa.LargeStringArray.from_buffers(len(at), pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data))
        return texts.cast(pa.string()), self._langs.take(pa.array(self._rows[at] + self._block_rows[block])).combine_chunks()


def _indexes(batches: Iterator[pa.RecordBatch]) -> Iterator[PhraseIndex]:
    waiting, size = [], 0
    for block in ta.blocks(batches):
        waiting.append(ta.Block(block.rows.select(["lang", "lang_key", "part"]), block.data, block.offsets))
        size += len(block.data)
        if size >= SHARD_BYTES:
            yield PhraseIndex(waiting)
            waiting, size = [], 0
    if size:
        yield PhraseIndex(waiting)


def _in_batches(rows: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    return (rows.slice(i, _ROWS_AT_ONCE) for i in range(0, len(rows), _ROWS_AT_ONCE))


def _count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Task function: words and pairs of each shard as hashes, and all words under their language's key."""

    def rows(hashes: np.ndarray, counts: np.ndarray, parts: np.ndarray) -> Iterator[pa.RecordBatch]:
        columns = [pa.array(hashes.view(np.int64)), pa.array(parts.astype(np.int32)), pa.array(counts.astype(np.int64))]
        return _in_batches(pa.RecordBatch.from_arrays(columns, ["phrase", "part", "n"]))

    for index in _indexes(batches):
        langs, counts = index.totals()
        yield from rows(langs, counts, np.zeros(len(langs)))
        yield from rows(index.keys, index.counts, index.parts)
        first, second, counts = index.pairs()
        yield from rows(_pair_hash(index.keys[first], index.keys[second]), counts, index.pair_parts)


class _BitFilter:
    """Tells which hashes may belong to a frequent phrase."""

    def __init__(self, data: bytes):
        self._bits = np.frombuffer(data, np.uint8)

    def __call__(self, hashes: np.ndarray) -> np.ndarray:
        passed, within = np.ones(len(hashes), bool), np.uint64(8 * len(self._bits) - 1)
        for at in (hashes & within, (hashes >> np.uint64(32)) & within):
            passed &= (self._bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
        return passed


_FOUND = "phrase long, head long, tail long, word string, lang string, n long"


def _count_triples(shared):
    """Task function: phrases of three words that have frequent pairs, and what frequent words and pairs consist of.

    Words have their text and language, pairs the hashes of their words as
    ``head`` and ``tail``. Phrases of three words have the hashes of their
    pairs there, and their count in a shard.
    """

    kinds = {"phrase": pa.int64(), "head": pa.int64(), "tail": pa.int64(), "word": pa.string(), "lang": pa.string(), "n": pa.int64()}

    def rows(**columns: np.ndarray | pa.Array) -> Iterator[pa.RecordBatch]:
        found = {k: pa.array(x.view(np.int64)) if isinstance(x, np.ndarray) else x for k, x in columns.items()}
        n = len(next(iter(found.values())))
        return _in_batches(pa.RecordBatch.from_arrays([found.get(k, pa.nulls(n, kind)) for k, kind in kinds.items()], list(kinds)))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent = _BitFilter(shared.value)
        for index in _indexes(batches):
            told = np.flatnonzero(frequent(_in_part(index.keys, index.parts)))
            texts, langs = index.texts(told)
            yield from rows(phrase=index.keys[told], word=texts, lang=langs)

            first, second, _ = index.pairs()
            hashes = _pair_hash(index.keys[first], index.keys[second])
            told = np.flatnonzero(frequent(_in_part(hashes, index.pair_parts)))
            yield from rows(phrase=hashes[told], head=index.keys[first[told]], tail=index.keys[second[told]])

            before, first, second, counts = index.triples(np.flatnonzero(frequent(hashes)))
            head, tail = (_pair_hash(index.keys[x], index.keys[y]) for x, y in ((before, first), (first, second)))
            kept = frequent(head)
            yield from rows(head=head[kept], tail=tail[kept], n=counts[kept])

    return count


def _bit_filter(phrases: DataFrame) -> bytes:
    """Two bits for each hash in ``phrase``, in a filter of at most ``_MOST_BITS``."""
    size = _BITMAP
    while size < min(16 * phrases.count(), _MOST_BITS):
        size *= 2
    places = F.array(F.col("phrase").bitwiseAND(size - 1), F.shiftrightunsigned("phrase", 32).bitwiseAND(size - 1))
    maps = (
        phrases.select(F.explode(places).alias("at"))
        .groupBy(F.shiftright("at", 15).alias("part"))
        .agg(F.bitmap_construct_agg(F.col("at").bitwiseAND(_BITMAP - 1)).alias("bits"))
    )
    found = bytearray(size // 8)
    for row in maps.toLocalIterator():
        found[row["part"] * _BITMAP // 8 : (row["part"] + 1) * _BITMAP // 8] = row["bits"]
    return bytes(found)


def _score(a: str, left: str, right: str) -> Column:
    """A million times a*a/(l*r), rounded down, without overflow."""
    wide = [F.col(c).cast("decimal(15,0)") for c in (a, left, right)]
    return F.call_function("div", F.lit(1_000_000).cast("decimal(7,0)") * (wide[0] * wide[0]), wide[1] * wide[2])


def find_collocations(documents: DataFrame, least: int = 10, covered: int = 50, top: int = 2000) -> DataFrame:
    """The phrases of two or three words that hold together best, for each language.

    ``documents`` has ``text`` and ``lang``. Words end at spaces and tabs, with
    A-Z lower-cased, and no phrase reaches across ``.,;:!?`` or a line end.
    Phrases count from ``least`` occurrences. Cut in two, a phrase scores a
    million times its count squared over the product of its parts' counts; the
    cut with the lowest score counts, the first of several. A pair is left out
    if a phrase of three words around it has ``covered`` percent or more of its
    occurrences.

    Returns the first ``top`` of each ``lang`` by score, count and phrase:
    ``lang``, ``rank``, ``phrase``, ``a`` (its count), ``l`` and ``r`` (those
    of its parts), ``n`` (words of the language) and ``score``.
    """
    lang = F.coalesce("lang", F.lit("und"))
    part = F.coalesce(*(F.when(F.xxhash64("text") % n == 0, k) for k, n in enumerate(_PART_SHARES)), F.lit(len(_PART_SHARES)))
    texts = documents.select("text", lang.alias("lang"), F.xxhash64(lang).alias("lang_key"), part.alias("part"))

    # A shard's rows are distinct, so adding up before the shuffles would gain nothing.
    counts = stored(
        texts.mapInArrow(_count_pairs, "phrase long, part int, n long").repartition("phrase")
        .groupBy("phrase").agg(F.sum("n").alias("n"), F.min("part").alias("part")).where(F.col("n") >= least)
    )
    told = F.col("phrase").bitwiseXOR((F.col("part") + 1) * F.lit(_PART_BITS))  # as _in_part
    shared = documents.sparkSession.sparkContext.broadcast(
        _bit_filter(counts.select(F.explode(F.array("phrase", told)).alias("phrase")))
    )
    counts = counts.select("phrase", "n")
    found = stored(
        texts.mapInArrow(_count_triples(shared), _FOUND).repartition("phrase", "head", "tail")
        .groupBy("phrase", "head", "tail", "word", "lang").agg(F.sum("n").alias("n"))
        .where((F.col("n") >= least) | F.col("phrase").isNotNull())
    )
    named = stored(found.where("phrase is not null").drop("n").join(counts, "phrase"))
    words = checkpointed(named.where("word is not null").select("phrase", "word", "lang", "n"))
    words = broadcast_if_small(words, F.length("word") + 64)
    pairs = stored(
        named.where("word is null").select("phrase", "head", "tail", F.col("n").alias("a"))
        .join(words.select(F.col("phrase").alias("head"), "lang", F.col("word").alias("word1"), F.col("n").alias("l")), "head")
        .join(words.select(F.col("phrase").alias("tail"), F.col("word").alias("word2"), F.col("n").alias("r")), "tail")
    )
    triples = stored(
        found.where("phrase is null").select("head", "tail", F.col("n").alias("a"))
        .join(pairs.select(F.col("phrase").alias("head"), "lang", "word1", "word2", F.col("l").alias("l1"), F.col("a").alias("l2")), "head")
        .join(pairs.select(F.col("phrase").alias("tail"), F.col("word2").alias("word3"), F.col("a").alias("r1"), F.col("r").alias("r2")), "tail")
    )
    around = lambda part: 100 * F.col("a") >= covered * F.col(part)
    inside = triples.where(around("l2")).select("head").union(triples.where(around("r1")).select("tail")).toDF("phrase").distinct()
    cut = lambda k: F.struct(_score("a", f"l{k}", f"r{k}").alias("score"), F.lit(k).alias("k"), F.col(f"l{k}").alias("l"), F.col(f"r{k}").alias("r"))
    phrases = (
        pairs.join(inside, "phrase", "left_anti")
        .select("lang", F.concat_ws(" ", "word1", "word2").alias("phrase"), "a", "l", "r", _score("a", "l", "r").alias("score"))
        .union(
            triples.withColumn("cut", F.least(cut(1), cut(2)))
            .select("lang", F.concat_ws(" ", "word1", "word2", "word3").alias("phrase"), "a", "cut.l", "cut.r", "cut.score")
        )
    )
    best = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    part = F.pmod(F.xxhash64("phrase"), F.lit(_SPREAD))
    ranked = phrases.withColumn("rank", F.row_number().over(Window.partitionBy("lang", part).orderBy(*best))).where(F.col("rank") <= top)
    ranked = ranked.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best)).cast("long"))
    ranked = ranked.where(F.col("rank") <= top).withColumn("lang_key", F.xxhash64("lang"))
    return ranked.join(counts.toDF("lang_key", "n"), "lang_key").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
