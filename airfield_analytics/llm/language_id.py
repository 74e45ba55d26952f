"""Language identification by cross-parsing.

For each language a suffix automaton holds every substring of some labelled
text. A document is parsed with each of them: always the longest match, then
the next phrase. Text in the automaton's language has long matches, so the
language that needs the fewest phrases for the text, weighted by what naming
a phrase costs, is the document's.

The automatons run over thousands of text segments at once, a step for each
byte. Letters count without case, and everything outside letters is alike.

Definitions for odd rows: a text that is null or has no letter is ``und``
with score 0, as is every text if there is nothing to learn from. Ties go to
the language first in the alphabet. Rows with a null or empty language or
text teach nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airfield_analytics.llm import text_arrays as ta

UNDETERMINED = "und"
_SEGMENT = 512  # bytes parsed in one go; a phrase ends with its segment
_SNIPPET = 500  # characters that one document gives to the labelled text


def _symbols(samples: list[bytes]) -> np.ndarray:
    """A small number for each byte: 0 for all but letters, letters without case."""
    table = np.zeros(256, np.int64)
    table[97:123] = table[65:91] = np.arange(1, 27)
    beyond = np.unique(np.frombuffer(b"".join(samples), np.uint8))
    beyond = beyond[beyond > 127]
    table[128:] = 27  # any byte that no language has
    table[beyond] = 28 + np.arange(len(beyond))
    return table


def _automaton(text: np.ndarray, symbols: int) -> np.ndarray:
    """Transitions of the suffix automaton of ``text``, as a flat table.

    An entry is twice the next state, plus 1 where no longer match exists and
    the next phrase starts with this symbol. The last symbol is padding.
    """
    onward: list[dict[int, int]] = [{}]
    suffix, length, last = [-1], [0], 0
    for c in text.tolist():
        new = len(onward)
        onward.append({})
        suffix.append(0)
        length.append(length[last] + 1)
        p = last
        while p != -1 and c not in onward[p]:
            onward[p][c] = new
            p = suffix[p]
        if p != -1:
            q = onward[p][c]
            if length[p] + 1 == length[q]:
                suffix[new] = q
            else:
                clone = len(onward)
                onward.append(dict(onward[q]))
                suffix.append(suffix[q])
                length.append(length[p] + 1)
                while p != -1 and onward[p].get(c) == q:
                    onward[p][c] = clone
                    p = suffix[p]
                suffix[q] = suffix[new] = clone
        last = new
    again = np.ones(symbols + 1, np.int64)
    again[list(onward[0])] = 2 * np.array(list(onward[0].values())) + 1
    again[symbols] = 0
    table = np.tile(again, (len(onward), 1))
    for state, to in enumerate(onward):
        table[state, list(to)] = 2 * np.array(list(to.values()), np.int64)
    return table.astype(np.int32).ravel()


def _phrases(block: ta.Block, codes: np.ndarray, tables: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """Phrases that each text needs in each language."""
    width = int(codes.max()) + 2
    sizes = np.diff(block.offsets)
    parts = -(-sizes // _SEGMENT)
    row = np.repeat(np.arange(len(sizes)), parts)
    at = block.offsets[row] + (np.arange(len(row)) - (np.cumsum(parts) - parts)[row]) * _SEGMENT
    left = np.minimum(block.offsets[row + 1] - at, _SEGMENT)
    order = np.argsort(-left, kind="stable")
    row, at, left = row[order], at[order], left[order]
    symbols = codes[block.data]
    state = np.zeros((len(begins), len(row)), np.int64)
    counts = np.ones((len(begins), len(row)), np.int64)
    active = np.searchsorted(-left, -np.arange(_SEGMENT), "left")  # segments longer than the step
    for step in range(int(left.max(initial=0))):
        n = active[step]
        found = tables[begins[:, None] + state[:, :n] * width + symbols[at[:n] + step]]
        counts[:, :n] += found & 1
        state[:, :n] = found >> 1
    total = np.zeros((len(begins), len(sizes)))
    for language, of in enumerate(counts):
        total[language] = np.bincount(row, of, len(sizes))
    return total


def _identifier(samples: dict[str, bytes]):
    """Task function: language and score of each text."""
    names = sorted(samples)
    codes = _symbols([samples[x] for x in names])
    tables = [_automaton(codes[np.frombuffer(samples[x], np.uint8)], int(codes.max()) + 1) for x in names]
    begins = np.cumsum([0, *map(len, tables)])[:-1]
    joined = np.concatenate(tables)
    cost = np.log2([len(samples[x]) + 1 for x in names])[:, None]

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in ta.blocks(batches):
            bits = _phrases(block, codes, joined, begins) * cost
            best = bits.argmin(axis=0)
            least = np.sort(bits, axis=0)[:2]
            second = least[-1] if len(names) > 1 else np.full(len(block), np.inf)
            score = 1 - least[0] / np.maximum(second, 1e-9)
            lettered = block.rows.column("lettered").to_numpy(zero_copy_only=False).astype(bool)
            yield pa.RecordBatch.from_arrays(
                [
                    block.rows.column("doc_id"),
                    pa.array(np.where(lettered, np.array(names)[best], UNDETERMINED), pa.string()),
                    pa.array(np.where(lettered, score, 0.0)),
                ],
                ["doc_id", "lang_pred", "score"],
            )

    return identify


def language_samples(labelled: DataFrame, bytes_per_language: int = 16_000) -> dict[str, bytes]:
    """Some text of each language, from passages of distinct documents.

    Documents are chosen by a hash of their text, in a share of the distinct
    texts that gives about three times what is needed, and cut to
    ``bytes_per_language``. So copies don't crowd out other texts, and short
    texts are chosen in larger numbers.
    """
    usable = labelled.where("lang <> '' and text rlike '\\\\p{L}'").select("lang", "text")
    passages = F.least(F.length("text"), F.lit(_SNIPPET)) / _SNIPPET
    distinct = usable.select("lang", F.xxhash64("text").alias("text_hash"), passages.alias("passages")).distinct()
    counts = {r["lang"]: r["n"] for r in distinct.groupBy("lang").agg(F.sum("passages").alias("n")).collect()}
    if not counts:
        return {}
    wanted = 3 * bytes_per_language / _SNIPPET
    share = F.create_map(*[F.lit(x) for k, n in counts.items() for x in (k, min(1.0, wanted / n))])
    place = F.pmod(F.xxhash64("text"), F.lit(1 << 30))
    begin = 1 + F.pmod(F.hash("text"), F.greatest(F.lit(1), F.length("text") - _SNIPPET))
    chosen = (
        usable.withColumn("place", place)
        .where(F.col("place") <= share[F.col("lang")] * (1 << 30))
        .select("lang", "place", F.substring("text", begin, F.lit(_SNIPPET)).alias("passage"))
        .distinct()
        .orderBy("place", "passage")
    )
    samples: dict[str, bytes] = {}
    for r in chosen.collect():
        samples[r["lang"]] = (samples.get(r["lang"], b"") + r["passage"].encode() + b"\n")[:bytes_per_language]
    return samples


def identify_languages(
    documents: DataFrame, labelled: DataFrame, bytes_per_language: int = 16_000
) -> DataFrame:
    """The language of every whole text: ``doc_id, lang_pred, score``.

    ``labelled`` has ``text`` and ``lang``; at most ``bytes_per_language``
    bytes of it are learnt for each language, from passages all over the
    table. ``score`` says by how much, from 0 to 1, the language needs less
    than the second best.
    """
    samples = language_samples(labelled, bytes_per_language)
    if not samples:
        return documents.select(
            "doc_id", F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score")
        )
    lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("lettered")
    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text", lettered).mapInArrow(
        _identifier(samples), "doc_id long, lang_pred string, score double"
    )
