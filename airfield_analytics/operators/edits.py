"""Operators over the airport edit feed.

The feed lists edits in order of receipt (``edit_id``); ``edited_at`` is
when each edit was made. Re-delivered edits keep their ``edit_id`` and are
identical copies.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airfield_analytics.schemas import AIRPORTS

BUCKET = "_bucket"

# Reference SQL (DuckDB dialect): the airports after applying the feed.
_AIRPORT_COLUMNS = ", ".join(AIRPORTS.headers)
AIRPORTS_AFTER_EDITS_SQL = f"""
WITH latest AS (
  SELECT DISTINCT ON (id) * FROM airport_edits
  WHERE lower(change) IN ('upsert', 'delete')
  ORDER BY id, edited_at DESC, edit_id DESC
), current AS (
  SELECT DISTINCT ON (id) * FROM airports ORDER BY id
)
SELECT {_AIRPORT_COLUMNS}, CAST(NULL AS BIGINT) AS edit_id,
       CAST(NULL AS TIMESTAMPTZ) AS edited_at
FROM current WHERE id NOT IN (SELECT id FROM latest)
UNION ALL
SELECT {_AIRPORT_COLUMNS}, edit_id, edited_at
FROM latest WHERE lower(change) = 'upsert'
"""

# Reference SQL (DuckDB dialect): airports per country counted anew, before and after the feed.
COUNTS_KEPT_BY_EDITS_SQL = f"""
WITH n AS (
  SELECT iso_country, count(DISTINCT id) AS before, 0 AS after FROM airports GROUP BY iso_country
  UNION ALL
  SELECT iso_country, 0, count(*) FROM ({AIRPORTS_AFTER_EDITS_SQL}) a GROUP BY iso_country
)
SELECT iso_country, CAST(sum(before) AS BIGINT) AS before, CAST(sum(after) - sum(before) AS BIGINT) AS change,
  CAST(sum(after) AS BIGINT) AS airports
FROM n GROUP BY iso_country
"""

# Reference SQL (DuckDB dialect): the running maximum as one ordered window.
LATE_EDITS_SQL = """
WITH e AS (
  SELECT DISTINCT ON (edit_id) edit_id, id, edited_at FROM airport_edits ORDER BY edit_id
), m AS (
  SELECT edit_id, id, edited_at,
         max(edited_at) OVER (ORDER BY edit_id
                              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev
  FROM e
)
SELECT edit_id, id, edited_at, epoch_us(prev) - epoch_us(edited_at) AS lateness_us
FROM m
WHERE edited_at < prev
"""


def _with_range(df: DataFrame, bounds: list[int]) -> DataFrame:
    """Add ``BUCKET``: the index of the ``edit_id`` range each row falls in.

    Range ``i`` is ``[bounds[i-1], bounds[i])``. The lookup is Spark's
    ``Bucketizer``, a binary search over the bounds in the JVM, so its cost
    per row is logarithmic and its code size does not grow with the number
    of ranges. Ids are compared as doubles; that map never decreases, so a
    larger id never lands in an earlier range, which is all the scan needs.
    """
    if not bounds:
        return df.withColumn(BUCKET, F.lit(0))
    splits = [float("-inf")] + [float(b) for b in bounds] + [float("inf")]
    distinct = sorted(set(splits))
    bucketizer = Bucketizer(
        splits=distinct, inputCol="edit_id", outputCol=BUCKET, handleInvalid="keep"
    )
    return bucketizer.transform(df).withColumn(BUCKET, F.col(BUCKET).cast("int"))


def receipt_ranges(edits: DataFrame, ranges: int) -> list[int]:
    """Bounds that split ``edit_id`` into ``ranges`` ranges of similar size.

    An edit counts once however often it was delivered, so a much-repeated
    one doesn't draw the bounds together. The result is ``ranges - 1``
    numbers, whatever the size of the feed.
    """
    if ranges <= 1:
        return []
    qs = [i / ranges for i in range(1, ranges)]
    row = edits.select("edit_id").distinct().agg(F.percentile_approx("edit_id", qs, 10_000).alias("q")).first()
    return sorted(set(row["q"] or []))


def late_edits(edits: DataFrame, ranges: int | None = None) -> DataFrame:
    """Edits received after an edit that was made later than they were.

    An edit is late when its ``edited_at`` is earlier than the greatest
    ``edited_at`` of all edits received before it (smaller ``edit_id``);
    ``lateness_us`` is that greatest time minus its own, in microseconds.
    Ties are not late. Output: ``edit_id, id, edited_at, lateness_us``.

    The running maximum over the whole feed is computed as a two-level
    prefix scan rather than one window over a single partition: the feed is
    cut into ``ranges`` ranges of ``edit_id``; a window gives the running
    maximum inside each range, and the maxima of all earlier ranges (one
    row per range, a bounded broadcast) complete it. Re-delivered copies are
    removed first by an aggregate that combines them inside each task, so a
    much-repeated edit never piles up in one task; the deduplicated rows are
    then shuffled once more, by range, for the window. The range maxima come
    from a partial aggregate and move one row per task and range. A first
    pass over ``edit_id`` alone finds the range bounds.
    """
    spark = edits.sparkSession
    if ranges is None:
        ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranges = max(1, ranges)
    narrow = edits.select("edit_id", "id", "edited_at")
    bounds = receipt_ranges(narrow, ranges)
    # Copies collapse in each task before any shuffle (a partial aggregate),
    # so even an edit delivered a million times costs one row per task.
    once = narrow.dropDuplicates(["edit_id"])
    before = Window.partitionBy(BUCKET).orderBy("edit_id").rowsBetween(
        Window.unboundedPreceding, -1
    )
    scanned = _with_range(once, bounds).withColumn("_prev", F.max("edited_at").over(before))
    # Copies do not change a maximum, so the range maxima are aggregated
    # straight from the scan, partially in every task: a tiny shuffle.
    earlier_ranges = (
        _with_range(narrow, bounds)
        .groupBy(BUCKET)
        .agg(F.max("edited_at").alias("_range_max"))
        # One row per range: this window and the broadcast below stay small.
        .withColumn(
            "_prior",
            F.max("_range_max").over(
                Window.orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
            ),
        )
        .select(BUCKET, "_prior")
    )
    prev = F.greatest(F.col("_prev"), F.col("_prior"))
    return (
        scanned.join(F.broadcast(earlier_ranges), BUCKET)
        .where(F.col("edited_at") < prev)
        .select(
            "edit_id",
            "id",
            "edited_at",
            (F.unix_micros(prev) - F.unix_micros(F.col("edited_at"))).alias("lateness_us"),
        )
    )


def latest_edits(edits: DataFrame) -> DataFrame:
    """The edit that wins for each airport id: ``id, e`` (``e`` the edit as a struct).

    The winner has the greatest ``edited_at``; among edits made at the same
    instant, the one received last (greatest ``edit_id``). Only ``upsert``
    and ``delete`` edits take part, in any letter case (``e.change`` is
    lower-cased). A partial aggregate (``max_by``): an airport edited many
    times costs one row per task before the shuffle. The same expression
    runs on a stream, where the state store keeps one row per airport.
    """
    change = F.lower(F.col("change"))
    cols = [c for c in AIRPORTS.headers if c != "id"]
    return (
        edits.where(change.isin("upsert", "delete"))
        .groupBy("id")
        .agg(
            F.max_by(
                F.struct(
                    change.alias("change"),
                    "edit_id",
                    "edited_at",
                    *[F.col(c).alias(c) for c in cols],
                ),
                F.struct("edited_at", "edit_id"),
            ).alias("e")
        )
    )


def merge_latest_edits(airports: DataFrame, latest: DataFrame) -> DataFrame:
    """Apply the winning edit per airport (``latest_edits``) to a raw airports table.

    Upserts replace the record or add a new airport, deletes remove it;
    airports without edits stay, repeated airport rows appear once. Output:
    the raw airport columns plus ``edit_id`` and ``edited_at`` of the edit
    that produced the row (null for untouched airports). Both sides are
    hash-partitioned by ``id`` and meet in one join.
    """
    cols = AIRPORTS.headers
    current = airports.select(*cols).dropDuplicates(["id"])
    joined = current.alias("a").join(latest.alias("l"), "id", "full_outer")
    edited = F.col("l.e").isNotNull()
    return joined.where(~edited | (F.col("l.e.change") == F.lit("upsert"))).select(
        "id",
        *[
            F.when(edited, F.col(f"l.e.{c}")).otherwise(F.col(f"a.{c}")).alias(c)
            for c in cols
            if c != "id"
        ],
        F.col("l.e.edit_id").alias("edit_id"),
        F.col("l.e.edited_at").alias("edited_at"),
    )


def apply_edits(airports: DataFrame, edits: DataFrame) -> DataFrame:
    """The airports table as it stands after every edit of the feed.

    For each airport id the latest edit wins (greatest ``edited_at``, then
    greatest ``edit_id``); an ``upsert`` replaces the record or adds a new
    airport, a ``delete`` removes it, and edits whose ``change`` is missing
    or unknown are not applied. See ``latest_edits`` and
    ``merge_latest_edits``.
    """
    return merge_latest_edits(airports, latest_edits(edits))


def country_changes(airports: DataFrame, edits: DataFrame) -> DataFrame:
    """How the edits change the number of airports in each country: ``iso_country, change``.

    ``airports`` is the raw table as it stood before the edits. Each edited
    airport takes one from its country before and gives one to its country
    after; what lies between cancels out, so only its latest edit matters.
    Airports without edits are not counted, and countries whose number stays
    the same are left out.
    """
    latest = latest_edits(edits)
    before = airports.select("id", "iso_country").dropDuplicates(["id"])
    signed = lambda country, sign, counts: F.struct(
        country.alias("iso_country"), F.when(counts, sign).otherwise(0).cast("long").alias("change")
    )
    known = before.withColumn("known", F.lit(True))
    return (
        latest.join(known, "id", "left")
        .select(
            F.inline(
                F.array(
                    signed(F.col("iso_country"), -1, F.col("known")),
                    signed(F.col("e.iso_country"), 1, F.col("e.change") == "upsert"),
                )
            )
        )
        .groupBy("iso_country").agg(F.sum("change").alias("change"))
        .where("change <> 0")
    )


def apply_country_changes(counts: DataFrame, changes: DataFrame) -> DataFrame:
    """Stored counts brought up to date: ``iso_country, before, change, airports``.

    ``counts`` has ``iso_country`` and ``airports``, a row for each country. A
    country that lost all its airports stays, with none.
    """
    stored = counts.select("iso_country", F.col("airports").alias("before"), F.lit(0).cast("long").alias("change"))
    return (
        stored.unionByName(changes.select("iso_country", F.lit(0).cast("long").alias("before"), "change"))
        .groupBy("iso_country").agg(F.sum("before").alias("before"), F.sum("change").alias("change"))
        .withColumn("airports", F.col("before") + F.col("change"))
    )
