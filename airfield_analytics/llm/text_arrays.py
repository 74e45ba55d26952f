"""Whole texts as NumPy byte arrays: blocks, words and rolling hashes.

Arrow hands a task its texts as one byte buffer with offsets, so words and
their hashes can be found for thousands of texts at once. Texts are taken in
blocks of about ``BLOCK_BYTES`` to bound memory; a longer text is a block of
its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 18

_BASE = np.uint64(0x9E3779B97F4A7C15 | 5)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
#: One random number for each byte; upper-case letters share their lower case's.
_BYTE_CODES = np.random.default_rng(20240607).integers(1, 1 << 63, 256, dtype=np.uint64)
_FOLDED_CODES = _BYTE_CODES.copy()
_FOLDED_CODES[65:91] = _BYTE_CODES[97:123]

#: Bytes of words made of letters, digits and everything outside ASCII.
LETTERS_AND_DIGITS = np.zeros(256, bool)
LETTERS_AND_DIGITS[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True
#: Bytes of words that end at white space only.
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[32, *range(9, 14)]] = False

_powers: dict[int, np.ndarray] = {}


def powers(base: np.uint64, n: int) -> np.ndarray:
    """``base ** 0 .. base ** (n - 1)`` modulo 2**64."""
    known = _powers.get(int(base))
    if known is None or len(known) < n:
        known = np.full(max(n, BLOCK_BYTES + 1), base, np.uint64)
        known[0] = 1
        known = np.multiply.accumulate(known)
        if n <= 16 * BLOCK_BYTES:
            _powers[int(base)] = known
    return known[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers so that every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@dataclass
class Block:
    """Some rows of a batch; text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    rows: pa.RecordBatch
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1


def blocks(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[Block]:
    """Cut Arrow batches into blocks of whole texts; a null text counts as empty."""
    for batch in batches:
        texts = pc.fill_null(batch.column(column), "").cast(pa.large_string())
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset :][: len(texts) + 1]
        data = texts.buffers()[2]
        data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
        i = 0
        while i < len(texts):
            j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + BLOCK_BYTES, "right")) - 1)
            j = min(j, len(texts))
            yield Block(
                batch.slice(i, j - i), data[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i]
            )
            i = j


class RollingHash:
    """Hashes of any substrings of a block, from prefix sums."""

    def __init__(self, data: np.ndarray, fold_case: bool = False):
        codes = (_FOLDED_CODES if fold_case else _BYTE_CODES)[data]
        codes *= powers(_BASE, len(data))
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(codes, out=self._sums[1:])
        self._shifts = powers(_INVERSE, len(data) + 1)

    def raw(self, length: int) -> np.ndarray:
        """Unscrambled hash of every substring of ``length`` bytes, by start."""
        n = len(self._sums) - length
        return (self._sums[length:] - self._sums[:n]) * self._shifts[:n]

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hash of each substring from ``starts`` to ``ends``, its length included."""
        h = (self._sums[ends] - self._sums[starts]) * self._shifts[starts]
        return mix(h + (ends - starts).astype(np.uint64))


@dataclass
class Words:
    """Words of a block in order; text ``i`` has those from ``first[i]`` to ``first[i + 1]``.

    Word ``j`` is ``data[starts[j]:ends[j]]`` of the block.
    """

    hashes: np.ndarray
    first: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)


def words(block: Block, in_word: np.ndarray) -> Words:
    """The words of every text, A-Z lower-cased; no word spans two texts."""
    inside = in_word[block.data]
    before = np.zeros(len(inside) + 1, bool)
    before[1:] = inside
    before[block.offsets] = False
    starts = np.flatnonzero(inside & ~before[:-1])
    after = np.zeros(len(inside) + 1, bool)
    after[:-1] = inside
    after[block.offsets] = False
    ends = np.flatnonzero(inside & ~after[1:]) + 1
    hashes = RollingHash(block.data, fold_case=True).of(starts, ends)
    return Words(hashes, np.searchsorted(starts, block.offsets), starts, ends)


def shingles(found: Words, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``k`` words and, for each, its first word.

    Runs that would reach into the next text are left out.
    """
    n = len(found.hashes) - k + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    total = np.zeros(n, np.uint64)
    for j in range(k):
        total = total * _BASE + found.hashes[j : j + n]
    ends = np.repeat(found.first[1:], found.counts)[:n]
    at = np.arange(n)
    whole = at + k <= ends
    return mix(total[whole]), at[whole]


def rows_of(positions: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The text that each of the positions lies in."""
    return np.searchsorted(first, positions, "right") - 1
