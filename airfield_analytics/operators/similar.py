"""Airport names of a country that differ by a few letters, found without comparing all pairs.

Names at most two edits apart have in common what is left of them without up to
two letters each, so only names that share such a rest are compared. However
common a part of the names is, like "Airport", it brings nothing together.

A name has some two hundred rests, too many to send each through the cluster.
They are made where they meet instead: a name is sent, once for each of the few
ways to lose letters of two kinds, to the groups that its rests belong to.

Long names have too many rests. They are compared when their rarest pieces have
one in common: every edit changes only as many pieces as a piece has letters.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airfield_analytics.session import checkpointed

MOST_EDITS = 2
_LONG = 64  # letters from which names are compared by their pieces
PIECE = 8  # letters
_PREFIX = PIECE * MOST_EDITS + 1  # rarest pieces that close names have one in common of

_KINDS = np.array([1, 3, 9, 27], np.uint8)  # of letters; 0 is none. The sum of two tells which they are
_GROUP = 4_000  # names whose rests make up a group, on average
_AT_ONCE = 1 << 21  # rests looked at together
_STEP = 0x9E3779B97F4A7C15  # odd, so that it can be divided by
_BACK = np.uint64(pow(_STEP, -1, 1 << 64))
_COPIES = "group long, lost int, isoCountry string, name string, id long"
_PAIRS = "isoCountry string, id long, name string, other_id long, other_name string"


def _mixed(numbers: np.ndarray) -> np.ndarray:
    """Numbers spread over 64 bits; 0 stays 0."""
    numbers = (numbers ^ (numbers >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    numbers = (numbers ^ (numbers >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return numbers ^ (numbers >> np.uint64(31))


def _letters(names: list[str], width: int) -> tuple[np.ndarray, np.ndarray]:
    """Code points of each name's letters, 0 after its end, and the letters' kinds."""
    codes = np.array(names, f"<U{width}").view(np.uint32).reshape(len(names), width)
    return codes, np.where(codes > 0, _KINDS[codes % len(_KINDS)], np.uint8(0))


def _sender(groups: int):
    """Copies each name for every two kinds of letters that it can lose, to the group of what is left.

    Rests of one country with equally many letters of each kind share a group.
    """
    every = np.append(_KINDS, np.uint8(0))
    a, b = np.triu_indices(len(every))

    def send(batches):
        for batch in batches:
            names = pa.Table.from_batches([batch])
            if names.num_rows:
                _, kinds = _letters(names["name"].to_pylist(), _LONG + MOST_EDITS)
                held = np.stack([(kinds == kind).sum(axis=1) for kind in every], axis=1)
                held[:, -1] = MOST_EDITS
                row, pair = np.nonzero((held[:, a] > (a == b)) & (held[:, b] > 0))
                weights = _mixed(every.astype(np.uint64))
                countries = np.array([zlib.crc32(country.encode()) for country in names["isoCountry"].to_pylist()], np.uint64)
                whole = _mixed(countries) + (held.astype(np.uint64) * weights).sum(axis=1, dtype=np.uint64)
                group = _mixed(whole[row] - weights[a][pair] - weights[b][pair]) % np.uint64(groups)
                lost = (every[a] + every[b])[pair].astype(np.int32)
                copies = names.take(row).add_column(0, "lost", pa.array(lost))
                yield from copies.add_column(0, "group", pa.array(group.astype(np.int64))).to_batches()

    return send


def _rests(names: list[str], lost: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of what is left of each name without letters of the ``lost`` kinds, and the row of the name of each."""
    text, lengths = np.array(names, object), np.array([len(name) for name in names])
    hashes, rows = [], []
    for length in np.unique(lengths):
        # Two places without a letter follow each name, so pairs of places cover fewer losses too.
        first, second = np.triu_indices(length + 1, 1)
        first, second = np.append(first, length), np.append(second, length + 1)
        powers = np.cumprod(np.full(length + 2, _STEP, np.uint64))
        alike = np.flatnonzero(lengths == length)
        for part in np.array_split(alike, len(alike) * len(first) // _AT_ONCE + 1):
            codes, kinds = _letters(list(text[part]), length + 2)
            row, pair = np.nonzero(kinds[:, first] + kinds[:, second] == lost[part, None])
            i, j = first[pair], second[pair]
            sums = np.zeros((len(part), length + 3), np.uint64)
            np.cumsum(_mixed(codes.astype(np.uint64)) * powers, axis=1, out=sums[:, 1:])
            # Letters after a lost one move a place forward.
            middle, end = sums[row, j] - sums[row, i + 1], sums[row, -1] - sums[row, j + 1]
            hashes.append(sums[row, i] + _BACK * (middle + _BACK * end))
            rows.append(part[row])
    return np.concatenate(hashes), np.concatenate(rows)


def _meet(names: pa.Table) -> pa.Table:
    """Pairs of names in a group that share a rest."""
    names = names.combine_chunks()
    ids, countries = names["id"].to_numpy(), names["isoCountry"].combine_chunks().dictionary_encode().indices.to_numpy()
    hashes, rows = _rests(names["name"].to_pylist(), names["lost"].to_numpy().astype(np.uint8))
    hashes += _mixed(countries.astype(np.uint64))[rows]
    order = np.argsort(hashes)
    hashes, rows = hashes[order], rows[order]
    met, at, apart = [np.zeros(0, np.int64)], np.arange(len(hashes)), 1
    while len(at):
        at = at[at < len(hashes) - apart]
        at = at[hashes[at] == hashes[at + apart]]
        one, other = rows[at], rows[at + apart]
        met.append(np.unique(np.minimum(one, other) * names.num_rows + np.maximum(one, other)))
        apart += 1
    one, other = np.divmod(np.unique(np.concatenate(met)), names.num_rows)
    kept = (ids[one] != ids[other]) & (countries[one] == countries[other])
    one, other = one[kept], other[kept]
    swapped = ids[one] > ids[other]
    left, right = names.take(np.where(swapped, other, one)), names.take(np.where(swapped, one, other))
    columns = [left["isoCountry"], left["id"], left["name"], right["id"], right["name"]]
    return pa.table(columns, ["isoCountry", "id", "name", "other_id", "other_name"])


def _sharing_rests(names: DataFrame) -> DataFrame:
    """Pairs of names in one country that are equal without up to two letters each."""
    groups = names.count() // _GROUP + 1
    spread = names.select("isoCountry", "name", "id").repartition(groups, "name")
    copies = spread.mapInArrow(_sender(groups), _COPIES)
    return copies.repartition(groups, "group").groupBy("group").applyInArrow(_meet, _PAIRS)


def _rarest_pieces(names: DataFrame) -> DataFrame:
    """``key`` for each of the rarest pieces of every name, repeated ones numbered."""
    starts = F.sequence(F.lit(1), F.length("name") - PIECE + 1)
    pieces = (
        names.select("*", F.explode(F.transform(starts, lambda i: F.substring(F.col("name"), i, F.lit(PIECE)))).alias("piece"))
        .groupBy(*names.columns, "piece").agg(F.count("*").alias("times"))
        .select(*names.columns, F.explode(F.sequence(F.lit(1), F.col("times"))).alias("time"), "piece")
    )
    pieces = checkpointed(pieces.select(*names.columns, F.concat("piece", F.col("time").cast("string")).alias("key")))
    counts = pieces.groupBy("key").agg(F.count("*").alias("n"))
    rarest = F.slice(F.sort_array(F.collect_list(F.struct("n", "key"))), 1, _PREFIX)
    return (
        pieces.join(counts, "key").groupBy(*names.columns).agg(rarest.alias("rarest"))
        .select(*names.columns, F.explode("rarest.key").alias("key"))
    )


def _sharing_pieces(names: DataFrame) -> DataFrame:
    """Pairs of long names in one country that share one of their rarest pieces."""
    keyed = checkpointed(_rarest_pieces(names).withColumn("letters", F.length("name")))
    other = keyed.select("isoCountry", "key", *[F.col(c).alias(f"other_{c}") for c in ("id", "name", "letters")])
    return (
        keyed.join(other, ["isoCountry", "key"])
        .where((F.col("id") < F.col("other_id")) & (F.abs(F.col("letters") - F.col("other_letters")) <= MOST_EDITS))
        .select("isoCountry", "id", "name", "other_id", "other_name")
    )


def similar_names(airports: DataFrame) -> DataFrame:
    """Pairs of different names in one country that at most two letter edits turn into each other.

    An edit adds, drops or changes one character. ``airports`` is the typed
    table. Airports with the same name count as one, under the smallest
    ``id``. Returns ``isoCountry``, ``id``, ``name``, ``other_id``,
    ``other_name`` and ``edits``, each pair once, with the smaller id first.
    """
    names = airports.groupBy("isoCountry", "name").agg(F.min("id").alias("id"))
    names = checkpointed(names.where("isoCountry is not null and id is not null"))
    # Names up to two letters longer than a short one can be close to it.
    short, long = names.where(F.length("name") < _LONG + MOST_EDITS), names.where(F.length("name") >= _LONG)
    return (
        _sharing_rests(short).unionByName(_sharing_pieces(long))
        .withColumn("edits", F.levenshtein("name", "other_name", MOST_EDITS))
        .where("edits >= 0")
        .distinct()
    )
