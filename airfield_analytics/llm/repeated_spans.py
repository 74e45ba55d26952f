"""Removal of long byte strings that occur more than once in a corpus.

A byte goes if it lies in any string of ``length`` bytes that also starts
elsewhere, in the same text or in another. Sorting every suffix would settle
this, but takes many times the corpus in disk space, so only sample suffixes
are sorted and the rest is induced from them:

1. Of each window of ``length`` bytes, the substring with the least hash is
   its sample. Equal windows have equal samples at equal places, and
   neighbouring windows mostly share one, so a corpus has about one sample in
   130 bytes. Neighbouring windows with one sample form a run. Where a text
   repeats itself at once, like a line written many times, so do its runs,
   and one row stands for them all.
2. Spark sorts and groups the runs by their sample. A sample that occurs once
   settles its windows: they occur once. Runs with equal text settle theirs:
   all of them repeat.
3. What remains are the edges of repeated passages, where runs share a sample
   but not all of their text. Of runs with equal text one stands for all, and
   the same steps are repeated on these runs with longer samples, which makes
   shorter runs, until a sample is a whole window. Runs that stand for several
   are known to repeat; they only go on to settle others that share a sample.

No step gathers a group of equal strings in one place, so a passage may occur
in any number of texts. Strings are compared by 64-bit hashes.

Passages can also be measured in words, which may be short or long. Each word
then becomes a code of fixed size, so that a number of words is a number of
bytes, and the codes are searched like any text.

Definitions for odd rows: a null text counts as empty; rows that repeat both
``doc_id`` and text are copies of each other like any others. Extra columns
are kept as they are. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airfield_analytics.llm import text_arrays as ta
from airfield_analytics.llm.components import broadcast_if_small, checkpointed, stored

_POSITION_BITS = np.uint64(24)  # of a position within a piece of text
_PIECE = 1 << 22  # longer texts are worked on in overlapping pieces


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Least of each ``width`` neighbouring values."""
    n = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    padded[: len(values)] = values
    grid = padded.reshape(-1, width)
    onward = np.minimum.accumulate(grid, axis=1).ravel()
    back = np.minimum.accumulate(grid[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(back[:n], onward[width - 1 : width - 1 + n])


def _sample_lengths(length: int) -> list[int]:
    """Ever longer samples, the last as long as a window."""
    return sorted({max(1, length // 3), max(1, length - length // 8), max(1, length - length // 40), length})


def _runs(data: np.ndarray, windows: np.ndarray, length: int, sample: int) -> tuple[np.ndarray, ...]:
    """Runs of windows: first and last window start, where repetitions end, sample hash, text hash, times.

    ``windows`` has a number for each window start; only neighbours with the
    same number, and none with a negative one, share a run. A run that equal
    ones follow at once, ``times`` in all, is returned with the last window
    start of them all.
    """
    rolling = ta.RollingHash(data)
    hashes = rolling.raw(sample)
    places = np.arange(len(hashes), dtype=np.uint64)
    least = _sliding_min((hashes >> _POSITION_BITS << _POSITION_BITS) | places, length - sample + 1)
    at = np.flatnonzero(windows >= 0)
    least, windows = least[at], windows[at]
    new = np.ones(len(at), bool)
    new[1:] = (least[1:] != least[:-1]) | (windows[1:] != windows[:-1])
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(at))[: len(first)] - 1
    place = (least[first] & ((np.uint64(1) << _POSITION_BITS) - np.uint64(1))).astype(np.int64)
    samples, content = ta.mix(hashes[place]), rolling.of(at[first], at[last] + length)
    other = np.ones(len(first), bool)
    other[1:] = (content[1:] != content[:-1]) | (samples[1:] != samples[:-1]) | (windows[first[1:]] != windows[first[:-1]])
    one = np.flatnonzero(other)
    end = np.append(one[1:], len(first))[: len(one)]
    return at[first[one]], at[last[one]], at[last[end - 1]], samples[one], content[one], end - one


def _listed_windows(block: ta.Block, length: int) -> tuple[np.ndarray, np.ndarray]:
    """For each byte of a block the listed run whose window starts there, or -1; copies of each run.

    Without a list, all windows of a text are one run.
    """
    numbers = np.full(len(block.data), -1, np.int64)
    if "runs" in block.rows.schema.names:
        lists = block.rows.column("runs")
        runs, copies = lists.flatten(), lists.flatten().field("copies").to_numpy()
        begin = block.offsets[np.repeat(np.arange(len(block)), np.diff(lists.offsets.to_numpy()))]
        first, last = begin + runs.field("first").to_numpy(), begin + runs.field("last").to_numpy()
    else:
        first, last = block.offsets[:-1], block.offsets[1:] - length
        copies = np.ones(len(block), np.int64)
    sizes = np.maximum(last - first + 1, 0)
    run = np.repeat(np.arange(len(first)), sizes)
    numbers[np.arange(len(run)) - (np.cumsum(sizes) - sizes)[run] + first[run]] = run
    return numbers, copies


_CODE = 8  # bytes that stand for a word


def _word_codes(block: ta.Block) -> ta.Block:
    """The block with each word's hash in place of its text."""
    found = ta.words(block, ta.NOT_SPACE)
    return ta.Block(block.rows, found.hashes.view(np.uint8), found.first * _CODE)


_RUNS = "text_key long, first int, last int, until int, sample long, content long, copies long"


def _run_finder(length: int, sample: int, by_words: bool):
    """Task function: the runs of windows of each text, or of its listed ``runs``.

    ``by_words`` looks at word codes in place of the texts' bytes.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in map(_word_codes, ta.blocks(batches)) if by_words else ta.blocks(batches):
            keys = block.rows.column("text_key").to_numpy(zero_copy_only=False)
            numbers, copies = _listed_windows(block, length)
            for begin in range(0, max(0, len(block.data) - length + 1), _PIECE):
                piece = block.data[begin : begin + _PIECE + length - 1]
                windows = numbers[begin : begin + len(piece) - length + 1]
                first, last, until, samples, content, times = _runs(piece, windows, length, sample)
                row = ta.rows_of(first + begin, block.offsets)
                shift = begin - block.offsets[row]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(keys[row]),
                        pa.array((first + shift).astype(np.int32)),
                        pa.array((last + shift).astype(np.int32)),
                        pa.array((until + shift).astype(np.int32)),
                        pa.array(samples.view(np.int64)),
                        pa.array(content.view(np.int64)),
                        pa.array(copies[windows[first]] * times),
                    ],
                    ["text_key", "first", "last", "until", "sample", "content", "copies"],
                )

    return find


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Task function: overlapping and touching spans of each text as one."""
    for batch in batches:
        lists = batch.column("spans")
        spans = lists.flatten()
        row = np.repeat(np.arange(len(batch)), np.diff(lists.offsets.to_numpy()))
        start = spans.field("start").to_numpy().astype(np.int64)
        end = spans.field("end").to_numpy().astype(np.int64)
        order = np.lexsort((start, row))
        row, start, end = row[order], start[order], end[order]
        # Ends reach further and further within a text; a text's own offset
        # keeps them below the starts of the next.
        far = int(end.max(initial=0)) + 2
        reach = np.maximum.accumulate(end + row * far)
        new = np.ones(len(row), bool)
        new[1:] = start[1:] + row[1:] * far > reach[:-1]
        at = np.flatnonzero(new)
        last = np.append(at[1:], len(row))[: len(at)] - 1
        merged = pa.StructArray.from_arrays(
            [pa.array(start[at].astype(np.int32)), pa.array((reach[last] - row[at] * far).astype(np.int32))],
            ["start", "end"],
        )
        bounds = np.searchsorted(row[at], np.arange(len(batch) + 1)).astype(np.int32)
        yield pa.RecordBatch.from_arrays(
            [batch.column("text_key"), pa.ListArray.from_arrays(pa.array(bounds), merged)], ["text_key", "spans"]
        )


def _decode_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Task function: the bytes of each text that its ``spans`` of word codes stand for."""
    for block in ta.blocks(batches):
        found = ta.words(block, ta.NOT_SPACE)
        lists = block.rows.column("spans")
        spans = lists.flatten()
        row = np.repeat(np.arange(len(block)), np.diff(lists.offsets.to_numpy()))
        first = found.first[row] - -spans.field("start").to_numpy() // _CODE
        last = found.first[row] + spans.field("end").to_numpy() // _CODE - 1
        yield pa.RecordBatch.from_arrays(
            [
                block.rows.column("text_key").take(pa.array(row)),
                pa.array((found.starts[first] - block.offsets[row]).astype(np.int32)),
                pa.array((found.ends[last] - block.offsets[row]).astype(np.int32)),
            ],
            ["text_key", "start", "end"],
        )


def _merged(found: DataFrame) -> DataFrame:
    """``text_key, spans`` from single spans ``text_key, start, end``."""
    return (
        found.groupBy("text_key")
        .agg(F.collect_list(F.struct("start", "end")).alias("spans"))
        .mapInArrow(_merge, "text_key long, spans array<struct<start: int, end: int>>")
    )


def repeated_spans(texts: DataFrame, length: int, by_words: bool = False) -> DataFrame:
    """``text_key, spans`` of the texts that hold repeated strings.

    ``texts`` has ``text_key`` and ``text``; spans are maximal, sorted runs of
    bytes from ``start`` to ``end`` (excluded) that repeated strings cover.
    ``by_words`` measures all of them in word codes of ``_CODE`` bytes.
    """
    # A run with copies was found in the round before, unless it repeats itself at once.
    unsettled = F.expr("copies = 1 or until > last")
    found, wanted = [], texts
    for sample in _sample_lengths(length):
        runs = stored(wanted.mapInArrow(_run_finder(length, sample, by_words), _RUNS))
        repeated = checkpointed(
            runs.groupBy("sample")
            .agg(
                F.sum("copies").alias("n"),
                (F.min("content") != F.max("content")).alias("mixed"),
                F.bool_or(unsettled).alias("unsettled"),
            )
            .where("n > 1 and unsettled")
            .select("sample", "mixed")
        )
        shared = stored(runs.join(broadcast_if_small(repeated), "sample"))
        found.append(shared.where("not mixed").select("text_key", "first", "until"))

        # Runs with a shared sample and differing text: one for each text of a run.
        mixed = shared.where("mixed")
        distinct = stored(
            mixed.groupBy("sample", "content").agg(
                F.min(F.struct("text_key", "first", "last")).alias("run"), F.sum("copies").alias("copies")
            )
        )
        copied = checkpointed(distinct.where("copies > 1").select("sample", "content"))
        found.append(
            mixed.join(broadcast_if_small(copied), ["sample", "content"], "left_semi")
            .select("text_key", "first", "until")
        )
        listed = checkpointed(
            distinct.select("run.*", "copies")
            .groupBy("text_key")
            .agg(F.collect_list(F.struct("first", "last", "copies")).alias("runs"))
        )
        wanted = texts.join(broadcast_if_small(listed, F.size("runs") * 24 + 64), "text_key")
    return _merged(
        reduce(DataFrame.union, found)
        .select("text_key", F.col("first").alias("start"), (F.col("until") + length).alias("end"))
    )


def repeated_passages(texts: DataFrame, words: int) -> DataFrame:
    """``text_key, start, end``: the bytes that repeated passages of ``words`` words cover.

    Words end at white space and are compared with A-Z lower-cased; the white
    space between them may differ.
    """
    spans = checkpointed(repeated_spans(texts, words * _CODE, by_words=True))
    return texts.join(broadcast_if_small(spans, F.size("spans") * 16 + 64), "text_key").mapInArrow(
        _decode_spans, "text_key long, start int, end int"
    )


def remove_repeated_spans(documents: DataFrame, length: int = 400, words: int | None = None) -> DataFrame:
    """Documents without the bytes that repeated strings cover.

    Strings of ``length`` bytes count and, if ``words`` is given, passages of
    so many words too, however short.

    Returns all columns of ``documents`` and ``kept_bytes`` (what is left of
    the text as UTF-8, which may begin or end within a character), and
    ``removed_spans`` (the maximal runs of removed bytes, from ``start`` up to
    ``end``). Every string is judged on the text as it came. Columns of
    ``documents`` that have these two names are replaced.
    """
    own = [c for c in documents.columns if c not in ("kept_bytes", "removed_spans")]
    texts = documents.select(
        F.xxhash64("doc_id", "text").alias("text_key"), "text", F.struct(*own).alias("document")
    )
    keyed = texts.select("text_key", "text")
    spans = repeated_spans(keyed, length)
    if words:
        spans = _merged(spans.select("text_key", F.inline("spans")).union(repeated_passages(keyed, words)))
    spans = checkpointed(spans)
    spans = broadcast_if_small(spans, F.size("spans") * 16 + 64)
    data = F.coalesce("text", F.lit("")).cast("binary")
    begins = F.concat(F.array(F.lit(0)), F.transform("removed_spans", lambda s: s["end"]))
    ends = F.concat(F.transform("removed_spans", lambda s: s["start"]), F.array(F.length(data)))
    left = F.aggregate(
        F.arrays_zip(begins.alias("a"), ends.alias("b")),
        F.lit(b""),
        lambda kept, piece: F.concat(kept, F.substring(data, piece["a"] + 1, piece["b"] - piece["a"])),
    )
    none = F.array().cast("array<struct<start: int, end: int>>")
    return (
        texts.join(spans, "text_key", "left")
        .withColumn("removed_spans", F.coalesce("spans", none))
        .select(
            "document.*",
            F.when(F.size("removed_spans") == 0, data).otherwise(left).alias("kept_bytes"),
            "removed_spans",
        )
    )


def without_repeated_spans(documents: DataFrame, length: int = 400, words: int | None = None) -> DataFrame:
    """``documents`` with repeated strings taken out of their ``text``.

    ``length`` and ``words`` are those of ``remove_repeated_spans``.
    Half characters at the cuts go too. Documents of which nothing is left
    are dropped; those that had no text are kept.
    """
    cleaned = remove_repeated_spans(documents, length, words)
    valid = F.replace(F.make_valid_utf8(F.col("kept_bytes").cast("string")), F.lit("\ufffd"), F.lit(""))
    text = F.when(F.size("removed_spans") == 0, F.col("text")).otherwise(valid)
    return (
        cleaned.where("size(removed_spans) = 0 or length(kept_bytes) > 0")
        .withColumn("text", text)
        .select(*documents.columns)
    )
